"""Call-record jobs: archive members to per-call outcome flags, toggle settings
and the tier-one feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import calls as cl
from carelens.session import scratch_path
from carelens.sources.archives import read_archives
from carelens.sources.tables import read_table, write_csv, write_parquet


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_archive_members")


def node_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_codes")


def call_records_parsed(spark: SparkSession, data_dir: str, allowed=cl.DEFAULT_ALLOWED) -> DataFrame:
    return cl.records_with_outcomes(members(spark, data_dir), node_codes(spark, data_dir), allowed)


def calls_merged(spark: SparkSession, data_dir: str, allowed=cl.DEFAULT_ALLOWED) -> DataFrame:
    return cl.merge_calls(call_records_parsed(spark, data_dir, allowed), members(spark, data_dir).count())


def call_node_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.node_flags(members(spark, data_dir), node_codes(spark, data_dir))


def ivr_path_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Moves of callers between IVR nodes as edges of a layered flow graph, also written as CSV for a flow diagram."""
    path = write_csv(cl.path_flows(members(spark, data_dir)), out_dir or scratch_path(spark, "path-flows"), mode="overwrite")
    return spark.read.schema("step int, source string, target string, n_calls long").option("header", True).csv(path)


def call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per call: call_id, tier1, sales_flag and the toggle map."""
    return cl.tier_one(calls_merged(spark, data_dir))


def feature_table(features: DataFrame) -> DataFrame:
    """Wide model table: tier1, sales_flag and one 0/1 column per toggle level.

    Call id and outcome flags are not features and are left out. Columns are
    named key_value; where names differ at most in case, the later ones get a
    number.
    """
    cols, used = [], {"tier1", "sales_flag"}
    for r in sorted(cl.toggle_levels(features).collect(), key=lambda r: (r.dummy, r.key)):
        name, n = r.dummy, 1
        while name.lower() in used:
            n += 1
            name = f"{r.dummy}_{n}"
        used.add(name.lower())
        cols.append(F.coalesce((F.try_element_at("toggles", F.lit(r.key)) == F.lit(r.value)).cast("int"), F.lit(0)).alias(name))
    return features.select("tier1", "sales_flag", *cols)


def call_archive_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled calls; the wide feature table is saved as Parquet."""
    merged = write_parquet(call_features(spark, data_dir), scratch_path(spark, "calls"))
    features = spark.read.parquet(merged)
    write_parquet(feature_table(features), out_dir or scratch_path(spark, "call-features"), mode="overwrite")
    return features


def call_toggle_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.toggle_dummies(calls_merged(spark, data_dir))


def call_toggle_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.toggle_modes(calls_merged(spark, data_dir))


def hidden_unit_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden-unit limits rows // (features + 1) // 5 and // 10 for the tier-one network."""
    calls = call_features(spark, data_dir).persist()
    n_rows = calls.count()
    features = cl.toggle_levels(calls).count() + 1
    calls.unpersist()
    return spark.createDataFrame(
        [(n_rows, features, n_rows // (features + 1) // 5, n_rows // (features + 1) // 10)],
        "n_rows bigint, features bigint, bound_5 bigint, bound_10 bigint")


def sparse_indicator_prune(spark: SparkSession, data_dir: str, cutoff: float = 0.05,
                           drop_suffix: str = "_OFF") -> DataFrame:
    return cl.prune_indicators(cl.dummy_means(calls_merged(spark, data_dir)), cutoff, drop_suffix)


def tar_archive_read(spark: SparkSession, root: str, last_n: int | None = None) -> DataFrame:
    return read_archives(spark, root, last_n)


# Reference SQL (DuckDB over the raw tables).
_ALLOWED = ", ".join(f"'{n}'" for n in cl.DEFAULT_ALLOWED)
_PARSED = f"""
WITH m AS (SELECT *, regexp_replace(record, '^\\s+|\\s+$', '', 'g') AS rec FROM call_archive_members),
f AS (SELECT archive, member_idx, rec, string_split(rec, '|') AS fl FROM m),
k AS (SELECT * FROM f WHERE len(fl) >= 14 AND contains(rec, 'receive>') AND fl[6] IN ({_ALLOWED})),
p AS (SELECT archive, member_idx, fl[3] || '-' || fl[4] || '-' || fl[5] AS call_id, fl[8] AS node,
             CASE WHEN fl[8] = 'prompt_AcctTypeNew' THEN 1 ELSE 0 END AS sales_flag,
             CASE WHEN starts_with(fl[14], 'networkxfer') THEN 1 ELSE 0 END AS xfer_flag,
             list_transform(list_filter(list_transform(string_split(string_split(rec, 'receive>')[2], '|'),
                                                       lambda t: string_split(t, '=')),
                                        lambda x: len(x) >= 2 AND COALESCE(string_split(x[1], ',')[2] = 'toggle', false)),
                            lambda x: {{'key': x[1], 'value': replace(x[2], '</', '')}}) AS toggles FROM k),
nf AS (SELECT node_name, max(CASE WHEN event_type_code = 'SS' THEN 1 ELSE 0 END) AS ss,
              max(CASE WHEN event_type_code IN ('INFD', 'Messaging', 'Service check - INFD') THEN 1 ELSE 0 END) AS inf,
              max(CASE WHEN event_type_code = 'AUTH' THEN 1 ELSE 0 END) AS auth
       FROM node_codes WHERE node_name IS NOT NULL GROUP BY node_name),
parsed AS (SELECT p.archive, p.member_idx, p.call_id, CAST(COALESCE(nf.ss, 0) AS INTEGER) AS ss_flag,
                  CAST(COALESCE(nf.inf, 0) AS INTEGER) AS inf_flag, CAST(sales_flag AS INTEGER) AS sales_flag,
                  CAST(xfer_flag AS INTEGER) AS xfer_flag, toggles, CAST(COALESCE(nf.auth, 0) AS INTEGER) AS auth
           FROM p LEFT JOIN nf ON p.node = nf.node_name)
"""

CALL_RECORDS_PARSED_SQL = _PARSED + """
SELECT archive, member_idx, call_id, ss_flag, inf_flag, sales_flag, xfer_flag, toggles FROM parsed"""

CALL_NODE_FLAGS_SQL = _PARSED + """
SELECT call_id, CAST(max(ss_flag) AS INTEGER) AS ss, CAST(max(inf_flag) AS INTEGER) AS inf,
       CAST(max(auth) AS INTEGER) AS auth FROM parsed GROUP BY call_id"""

_MERGED = _PARSED + """,
occ AS (SELECT call_id, archive, member_idx, unnest(toggles) AS t, generate_subscripts(toggles, 1) AS pos FROM parsed),
lastv AS (SELECT call_id, t.key AS key, t.value AS value FROM occ
          QUALIFY row_number() OVER (PARTITION BY call_id, t.key ORDER BY archive DESC, member_idx DESC, pos DESC) = 1),
maps AS (SELECT call_id, map_from_entries(list({'key': key, 'value': value})) AS toggles FROM lastv GROUP BY call_id),
merged AS (SELECT f.call_id, f.ss_flag, f.inf_flag, f.sales_flag, f.xfer_flag, COALESCE(maps.toggles, MAP {}) AS toggles
           FROM (SELECT call_id, CAST(max(ss_flag) AS INTEGER) AS ss_flag, CAST(max(inf_flag) AS INTEGER) AS inf_flag,
                        CAST(max(sales_flag) AS INTEGER) AS sales_flag, CAST(max(xfer_flag) AS INTEGER) AS xfer_flag
                 FROM parsed GROUP BY call_id) f LEFT JOIN maps USING (call_id)),
lv AS (SELECT DISTINCT t.key AS key, t.value AS value FROM lastv t)
"""

CALLS_MERGED_SQL = _MERGED + "SELECT * FROM merged"

CALL_ARCHIVE_FEATURES_SQL = _MERGED + """
SELECT call_id, CAST(CASE WHEN (ss_flag = 1 OR inf_flag = 1) AND xfer_flag = 0 THEN 1 ELSE 0 END AS INTEGER) AS tier1,
       sales_flag, toggles FROM merged"""

CALL_TOGGLE_DUMMIES_SQL = _MERGED + """
SELECT m.call_id, lv.key || '_' || lv.value AS dummy,
       CAST(COALESCE(m.toggles[lv.key] = lv.value, false) AS INTEGER) AS flag FROM merged m, lv"""

CALL_TOGGLE_MODES_SQL = _MERGED + """,
c AS (SELECT key, value, count(*) AS n FROM lastv GROUP BY ALL)
SELECT key AS toggle_key, first(value ORDER BY n DESC, value) AS mode_value, max(n) AS n_calls, sum(n)::BIGINT AS n_with_key
FROM c GROUP BY key"""

HIDDEN_UNIT_BOUNDS_SQL = _MERGED + """,
s AS (SELECT (SELECT count(*) FROM merged) AS n_rows, (SELECT count(*) FROM lv) + 1 AS features)
SELECT n_rows, features, (n_rows // (features + 1)) // 5 AS bound_5, (n_rows // (features + 1)) // 10 AS bound_10 FROM s"""

SPARSE_INDICATOR_PRUNE_SQL = _MERGED + """,
mn AS (SELECT key || '_' || value AS dummy, count(*) / (SELECT count(*) FROM merged) AS mean FROM lastv GROUP BY ALL)
SELECT dummy, mean, NOT (mean < 0.05 OR suffix(dummy, '_OFF')) AS kept,
       CASE WHEN mean < 0.05 THEN 'rare' WHEN suffix(dummy, '_OFF') THEN 'off_state' END AS reason FROM mn"""


def call_archive_stream_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Streams the member table into per-call flags and latest toggles."""
    from carelens.streaming.call_stream import run_merge
    base = scratch_path(spark, "call-stream")
    return run_merge(spark, f"{data_dir.rstrip('/')}/call_archive_members*.parquet", node_codes(spark, data_dir),
                     out_dir or f"{base}/merged", checkpoint_dir or f"{base}/checkpoints")
