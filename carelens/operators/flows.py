"""Weighted flow graphs as edge tables ``(graph_id, source, target, value)``.

Many independent graphs live in one table, keyed by ``graph_id``. Per-node
measures are aggregations; layering and tree roll-ups are driver loops of
distributed joins with lineage cut by checkpoints each round. Pointer jumping
keeps the number of rounds small in deep graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import parse_number
from carelens.operators.ranking import ordered_prefix
from carelens.session import ensure_checkpoint_dir

G = "graph_id"


def clean_edges(raw: DataFrame) -> DataFrame:
    """One row per (graph, source, target) with the text weight parsed to a double.

    Repeated rows are exact copies, so one per edge key stays.
    """
    return raw.dropDuplicates([G, "source", "target"]).select(
        G, "source", "target", parse_number("value").alias("value"))


def edges_from_node_link(docs: DataFrame) -> DataFrame:
    """Resolves zero-based link endpoints of node-link documents to node names."""
    nodes = docs.select(G, F.posexplode("nodes").alias("pos", "n")).select(G, "pos", F.col("n.name").alias("name"))
    links = docs.select(G, F.inline("links"))
    src = nodes.select(G, F.col("pos").alias("source"), F.col("name").alias("source_name"))
    tgt = nodes.select(G, F.col("pos").alias("target"), F.col("name").alias("target_name"))
    return (links.join(src, [G, "source"]).join(tgt, [G, "target"])
            .select(G, F.col("source_name").alias("source"), F.col("target_name").alias("target"),
                    F.col("value").cast("double").alias("value")))


def edges_from_stages(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts value pairs of each two adjacent columns: stage i links column i to i + 1."""
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("stage"), F.col(a).alias("from_value"), F.col(b).alias("to_value"))
                      for i, (a, b) in enumerate(zip(cols[:-1], cols[1:]))])
    return (df.select(F.inline(pairs)).groupBy("stage", "from_value", "to_value")
            .agg(F.count(F.lit(1)).alias("n")))


def edges_from_matrix(df: DataFrame, id_cols: Sequence[str], row_col: str) -> DataFrame:
    """Melts a wide matrix of text numbers into edges from column name to row.

    Cells that parse to a positive number become edges; dots in column names
    become spaces.
    """
    value_cols = [c for c in df.columns if c not in set(id_cols) | {row_col}]
    long = df.select(*id_cols, row_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"`{c}`").cast("string").alias("cell")) for c in value_cols
    ])).alias("c"))
    parsed = long.select(*id_cols, F.regexp_replace("c.col_name", r"\.", " ").alias("source"),
                         F.col(row_col).alias("target"), parse_number("c.cell").alias("value"))
    return parsed.where(F.col("value") > 0)


def make_bipartite(edges: DataFrame, suffix: str = " (from)") -> DataFrame:
    return edges.select(G, F.concat("source", F.lit(suffix)).alias("source"), "target",
                        F.coalesce("value", F.lit(1.0)).alias("value"))


def self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("source") == F.col("target")).select(G, F.col("source").alias("node"), "value")


def collapse_undirected(edges: DataFrame) -> DataFrame:
    return (edges.select(G, F.least("source", "target").alias("node_a"), F.greatest("source", "target").alias("node_b"))
            .groupBy(G, "node_a", "node_b").agg(F.count(F.lit(1)).cast("int").alias("n_edges")))


def adjacency(raw_edges: DataFrame) -> DataFrame:
    """Long-form weighted adjacency: rows per edge key and the sum of parsed weights."""
    return (raw_edges.select(G, "source", "target", parse_number("value").alias("v"))
            .groupBy(G, "source", "target")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("v"), F.lit(0.0)).alias("weight")))


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    out_rows = edges.select(G, F.col("source").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o"),
                            F.lit(None).cast("double").alias("iv"), F.col("value").alias("ov"))
    in_rows = edges.select(G, F.col("target").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                           F.col("value").alias("iv"), F.lit(None).cast("double").alias("ov"))
    return out_rows.unionByName(in_rows)


def node_table(edges: DataFrame, rows_per_range: int = 2_000_000) -> DataFrame:
    """Per graph and node: index in name order, degrees, inflow, outflow and node value."""
    per_node = _endpoint_rows(edges).groupBy(G, "node").agg(
        F.sum("i").cast("int").alias("in_degree"), F.sum("o").cast("int").alias("out_degree"),
        F.coalesce(F.sum("iv"), F.lit(0.0)).alias("inflow"), F.coalesce(F.sum("ov"), F.lit(0.0)).alias("outflow"))
    ranked = ordered_prefix(per_node, ["node"], partition_by=[G], rank_col="_r", rows_per_range=rows_per_range)
    return ranked.select(G, "node", (F.col("_r") - 1).cast("int").alias("node_idx"), "in_degree", "out_degree",
                         "inflow", "outflow", F.greatest("inflow", "outflow").alias("node_value"))


def flow_imbalance(nodes: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    diff = F.col("inflow") - F.col("outflow")
    tol = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("inflow"), F.abs("outflow"))
    return (nodes.where((F.col("in_degree") > 0) & (F.col("out_degree") > 0) & (F.abs(diff) > tol))
            .select(G, "node", "inflow", "outflow", diff.alias("difference")))


def link_offsets(edges: DataFrame, rows_per_range: int = 2_000_000) -> DataFrame:
    """Flow stacked before each edge at its source (by target name) and at its target (by source name)."""
    v = F.coalesce(F.col("value"), F.lit(0.0))
    base = edges.select(G, "source", "target", v.alias("value"))
    at_src = ordered_prefix(base, ["target"], partition_by=[G, "source"], sums={"_cs": F.col("value")},
                            rank_col="_r1", rows_per_range=rows_per_range, inclusive=False)
    at_src = at_src.select(G, "source", "target", "value", F.col("_cs").alias("source_offset"))
    at_tgt = ordered_prefix(at_src, ["source"], partition_by=[G, "target"], sums={"_ct": F.col("value")},
                            rank_col="_r2", rows_per_range=rows_per_range, inclusive=False)
    return at_tgt.select(G, "source", "target", "value", "source_offset",
                         F.col("_ct").alias("target_offset"))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the session's checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jump(rows: DataFrame, combine) -> DataFrame:
    """Doubles the reach of every row's pointer ``up`` until it leaves the graph.

    There is one row per node. After k rounds a pointer spans 2 ** k nodes, so
    a path of any length takes the logarithm of its graph's number of nodes,
    however many graphs there are. ``combine`` gets the rows and returns the
    next ones. Pointers that are left at the end go round a circle.
    """
    rows = _checkpointed(rows)
    largest = rows.groupBy(G).count().agg(F.max("count")).first()[0] or 0
    for _ in range(largest.bit_length() + 1):
        if rows.where("up is not null").isEmpty():
            break
        rows = _checkpointed(combine(rows))
    return rows


def peel_layers(edges: DataFrame) -> DataFrame:
    """Longest-path depth of every node; nodes on or behind a directed cycle get NULL.

    A node with one predecessor lies one layer behind it, so runs of such nodes
    are first skipped by pointer jumping. What remains are the sources and the
    nodes where edges meet: each gets its depth as soon as all its predecessors
    have theirs. There are as many rounds as meeting nodes on a path, and the
    state of each is checkpointed, so no plan grows with the depth.
    """
    e = _checkpointed(edges.select(G, F.col("source").alias("u"), F.col("target").alias("v")).distinct())
    nodes = e.select(G, F.col("u").alias("node")).union(e.select(G, F.col("v").alias("node"))).distinct()
    before = e.groupBy(G, F.col("v").alias("node")).agg(F.count("*").alias("n_before"), F.min("u").alias("only"))
    begun = nodes.join(before, [G, "node"], "left").select(
        G, "node", F.when(F.col("n_before") == 1, F.col("only")).alias("up"), F.when(F.col("n_before") == 1, F.col("only")).otherwise(F.col("node")).alias("anchor"),
        (F.col("n_before") == 1).cast("long").alias("behind"), F.col("n_before").isNull().alias("is_source"))

    def skip(rows: DataFrame) -> DataFrame:
        far = rows.select(G, F.col("node").alias("up"), F.col("up").alias("next"), F.col("anchor").alias("far"), F.col("behind").alias("more"))
        return rows.join(far, [G, "up"], "left").select(G, "node", F.col("next").alias("up"), F.coalesce("far", "anchor").alias("anchor"),
                                                        (F.col("behind") + F.coalesce("more", F.lit(0))).alias("behind"), "is_source")

    placed = _jump(begun.withColumn("behind", F.coalesce("behind", F.lit(0))), skip)
    meeting = placed.where("node = anchor")
    links = _checkpointed(e.join(meeting.select(G, F.col("node").alias("v")), [G, "v"]).join(
        placed.select(G, F.col("node").alias("u"), "anchor", "behind", F.col("up").isNotNull().alias("circle")), [G, "u"])
        .select(G, "v", "anchor", (F.col("behind") + 1).alias("behind"), "circle"))
    depths = _checkpointed(meeting.select(G, "node", F.when(F.col("is_source"), F.lit(0).cast("long")).alias("depth")))
    left = depths.where("depth is null").count()
    while left:
        known = links.join(depths.withColumnRenamed("node", "anchor"), [G, "anchor"], "left").groupBy(G, F.col("v").alias("node")).agg(
            F.max(F.col("depth") + F.col("behind")).alias("found"), F.max(F.col("depth").isNull() | F.col("circle")).alias("open"))
        depths = _checkpointed(depths.join(known, [G, "node"], "left").select(
            G, "node", F.coalesce("depth", F.when(~F.col("open"), F.col("found"))).alias("depth")))
        left, last = depths.where("depth is null").count(), left
        if left == last:
            break
    return placed.join(depths.withColumnRenamed("node", "anchor"), [G, "anchor"], "left").select(
        G, "node", F.when(F.col("up").isNull(), F.col("depth") + F.col("behind")).cast("int").alias("layer"))


def node_layers(edges: DataFrame) -> DataFrame:
    """Layer by longest path from a source, sinks moved to the last layer; graphs with a cycle
    get status 'cycle' and NULL layers."""
    depth = peel_layers(edges)
    outdeg = edges.groupBy(G, F.col("source").alias("node")).agg(F.count(F.lit(1)).alias("_out"))
    per_graph = depth.groupBy(G).agg(F.max("layer").alias("_max"),
                                     F.max(F.col("layer").isNull().cast("int")).alias("_cyc"))
    j = depth.join(per_graph, G).join(outdeg, [G, "node"], "left")
    status = F.when(F.col("_cyc") == 1, "cycle").otherwise("ok")
    layer = (F.when(F.col("_cyc") == 1, F.lit(None))
             .when(F.col("_out").isNull(), F.col("_max")).otherwise(F.col("layer")))
    return j.select(G, "node", layer.cast("int").alias("layer"), status.alias("status"))


def roll_up_weights(edges: DataFrame) -> DataFrame:
    """In forests, an edge into a leaf takes the leaf's weight (its incoming value, NULL as 0);
    any other edge the sum of its target's rolled outgoing edges.

    Graphs with a cycle, a self-loop or a node with two incoming edges give no rows.
    Pointer jumping adds up all weights below a node, at any depth.
    """
    shared = edges.groupBy(G, "target").agg(F.count("*").alias("n")).where("n > 1").select(G).distinct()
    inner = edges.select(G, F.col("source").alias("target")).distinct().withColumn("inner", F.lit(True))
    begun = edges.join(shared, G, "left_anti").join(inner, [G, "target"], "left").select(
        G, F.col("target").alias("node"), "source", F.col("source").alias("up"), F.when(F.col("inner").isNull(), F.coalesce("value", F.lit(0.0))).otherwise(0.0).alias("total"))

    def gather(rows: DataFrame) -> DataFrame:
        below = rows.where("up is not null").groupBy(G, F.col("up").alias("node")).agg(F.sum("total").alias("more"))
        far = rows.select(G, F.col("node").alias("up"), F.col("up").alias("next"))
        return rows.join(below, [G, "node"], "left").join(far, [G, "up"], "left").select(
            G, "node", "source", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))

    rolled = _jump(begun, gather)
    circles = rolled.where("up is not null").select(G).distinct()
    return rolled.join(circles, G, "left_anti").select(G, "source", F.col("node").alias("target"), F.col("total").alias("rolled_value"))
