"""Flow-graph jobs over the raw edge table: cleaning, node measures, layers,
roll-ups, offsets and the alternative graph encodings (node-link documents,
wide matrices, stage tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.functions.columns import clean_category
from carelens.operators import flows as fl
from carelens.plans.billing_frame import distinct_calls
from carelens.sources.tables import read_table

NODE_LINK_SCHEMA = T.StructType([
    T.StructField("graph_id", T.LongType()),
    T.StructField("nodes", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("source", T.IntegerType()), T.StructField("target", T.IntegerType()),
        T.StructField("value", T.DoubleType())]))),
])


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.clean_edges(read_table(spark, data_dir, "flow_edges"))


def flow_edges_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


def flow_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.node_table(clean(spark, data_dir))


def flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.flow_imbalance(fl.node_table(clean(spark, data_dir)))


def flow_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.node_layers(clean(spark, data_dir))


def flow_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.roll_up_weights(clean(spark, data_dir))


def flow_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.self_loops(clean(spark, data_dir))


def flow_undirected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.collapse_undirected(clean(spark, data_dir))


def flow_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.adjacency(read_table(spark, data_dir, "flow_edges"))


def flow_link_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.link_offsets(clean(spark, data_dir))


def flow_bipartite(spark: SparkSession, data_dir: str, suffix: str = " (from)") -> DataFrame:
    return fl.make_bipartite(clean(spark, data_dir), suffix)


def read_node_link(spark: SparkSession, path: str) -> DataFrame:
    """Node-link JSON documents, one per line, read with a declared schema."""
    return spark.read.schema(NODE_LINK_SCHEMA).json(path)


def node_link_edges(spark: SparkSession, path: str) -> DataFrame:
    return fl.edges_from_node_link(read_node_link(spark, path))


def matrix_edges(wide: DataFrame) -> DataFrame:
    """Edges of a wide flow matrix keyed by graph_id with one row per target."""
    return fl.edges_from_matrix(wide, ["graph_id"], "target")


def stage_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call counts between adjacent stages: channel to account type to account status."""
    calls = distinct_calls(read_table(spark, data_dir, "ivr_calls"))
    stages = ["source", "accounttype", "accountstatus"]
    return fl.edges_from_stages(calls.select(*[clean_category(c).alias(c) for c in stages]), stages)


# Reference SQL (DuckDB over the raw tables).
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_PARSED = (f"CASE WHEN regexp_matches(replace(trim(value), ',', ''), {_NUM}) "
           "THEN TRY_CAST(replace(trim(value), ',', '') AS DOUBLE) END")
_CLEAN = ("(SELECT graph_id, source, target, " + _PARSED + " AS value FROM (SELECT * FROM flow_edges "
          "QUALIFY row_number() OVER (PARTITION BY graph_id, source, target) = 1))")

FLOW_EDGES_CLEAN_SQL = f"SELECT * FROM {_CLEAN}"

_NODES = f"""
WITH e AS {_CLEAN},
ends AS (SELECT graph_id, source AS node, 0 AS i, 1 AS o, NULL::DOUBLE AS iv, value AS ov FROM e
         UNION ALL SELECT graph_id, target, 1, 0, value, NULL FROM e),
n AS (SELECT graph_id, node, CAST(sum(i) AS INTEGER) AS in_degree, CAST(sum(o) AS INTEGER) AS out_degree,
             COALESCE(sum(iv), 0) AS inflow, COALESCE(sum(ov), 0) AS outflow FROM ends GROUP BY ALL)
"""

FLOW_NODE_TABLE_SQL = _NODES + """
SELECT graph_id, node, CAST(row_number() OVER (PARTITION BY graph_id ORDER BY node COLLATE "C") - 1 AS INTEGER) AS node_idx,
       in_degree, out_degree, inflow, outflow, greatest(inflow, outflow) AS node_value FROM n
"""

FLOW_IMBALANCE_SQL = _NODES + """
SELECT graph_id, node, inflow, outflow, inflow - outflow AS difference FROM n
WHERE in_degree > 0 AND out_degree > 0
  AND abs(inflow - outflow) > 1e-9 * greatest(1, abs(inflow), abs(outflow))
"""

FLOW_SELF_LOOPS_SQL = f"SELECT graph_id, source AS node, value FROM {_CLEAN} WHERE source = target"

FLOW_UNDIRECTED_PAIRS_SQL = f"""
SELECT graph_id, least(source, target) AS node_a, greatest(source, target) AS node_b,
       CAST(count(*) AS INTEGER) AS n_edges FROM {_CLEAN} GROUP BY ALL
"""

FLOW_ADJACENCY_SQL = ("SELECT graph_id, source, target, count(*) AS n, COALESCE(sum(" + _PARSED
                      + "), 0) AS weight FROM flow_edges GROUP BY graph_id, source, target")

FLOW_LINK_OFFSETS_SQL = f"""
WITH e AS (SELECT graph_id, source, target, COALESCE(value, 0) AS value FROM {_CLEAN})
SELECT graph_id, source, target, value,
       COALESCE(sum(value) OVER (PARTITION BY graph_id, source ORDER BY target COLLATE "C"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS source_offset,
       COALESCE(sum(value) OVER (PARTITION BY graph_id, target ORDER BY source COLLATE "C"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS target_offset
FROM e
"""

FLOW_BIPARTITE_SQL = f"SELECT graph_id, source || ' (from)' AS source, target, COALESCE(value, 1) AS value FROM {_CLEAN}"

# The node-link documents encode the cleaned edges, so reading them back gives those edges.
NODE_LINK_JSON_EDGES_SQL = FLOW_EDGES_CLEAN_SQL

FLOW_MATRIX_EDGES_SQL = f"SELECT graph_id, replace(source, '.', ' ') AS source, target, value FROM {_CLEAN} WHERE value > 0"

STAGE_FLOW_EDGES_SQL = """
WITH c AS (SELECT * FROM ivr_calls QUALIFY row_number() OVER (PARTITION BY call_id) = 1),
k AS (SELECT CASE WHEN source IS NULL THEN 'MISSING' WHEN trim(source) = '' THEN 'BLANK' ELSE source END AS s,
             CASE WHEN accounttype IS NULL THEN 'MISSING' WHEN trim(accounttype) = '' THEN 'BLANK' ELSE accounttype END AS t,
             CASE WHEN accountstatus IS NULL THEN 'MISSING' WHEN trim(accountstatus) = '' THEN 'BLANK' ELSE accountstatus END AS a
      FROM c)
SELECT 1 AS stage, s AS from_value, t AS to_value, count(*) AS n FROM k GROUP BY ALL
UNION ALL SELECT 2, t, a, count(*) FROM k GROUP BY ALL
"""
