"""Per-call flags and latest toggles merged continuously from archive members.

Members may arrive in any order and a call's members may arrive in different
batches. Two streaming aggregations keep their state in the state store:
flag maxima per call, and per (call, toggle key) the value with the greatest
(archive, member index, position). Both results are order-independent and
unchanged by repeated members, so any batching and any restart give the
batch result. Each micro-batch's changed rows are written under a folder
named by its batch id (a replay overwrites it); readers take the latest row
per key, which is the upserted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import calls as cl

MEMBER_SCHEMA = "archive string, member_idx int, record string"
FLAGS = ["ss_flag", "inf_flag", "sales_flag", "xfer_flag"]


def _writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))
    return write


def start_merge(spark: SparkSession, source: str, node_codes: DataFrame, out_dir: str, checkpoint_dir: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                allowed=cl.DEFAULT_ALLOWED) -> list[StreamingQuery]:
    reader = spark.readStream.schema(MEMBER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = cl.records_with_outcomes(reader.parquet(source), node_codes, allowed)
    flags = records.groupBy("call_id").agg(*[F.max(c).cast("int").alias(c) for c in FLAGS])
    occ = records.select("call_id", "archive", "member_idx", F.posexplode("toggles").alias("pos", "t"))
    toggles = occ.groupBy("call_id", F.col("t.key").alias("key")).agg(
        F.max_by(F.col("t.value"), F.struct("archive", "member_idx", "pos")).alias("value"))
    base = out_dir.rstrip("/")
    ckpt = checkpoint_dir.rstrip("/")
    queries = []
    for df, name in ((flags, "flags"), (toggles, "toggles")):
        queries.append(df.writeStream.outputMode("update").foreachBatch(_writer(f"{base}/{name}"))
                       .option("checkpointLocation", f"{ckpt}/{name}").trigger(availableNow=True).start())
    return queries


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    r = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return df.withColumn("_r", r).where("_r = 1").drop("_r", "batch_id")


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current merged calls: one row per call with flags and the toggle map."""
    base = out_dir.rstrip("/")
    flags = _latest(spark.read.parquet(f"{base}/flags"), ["call_id"])
    toggles = _latest(spark.read.parquet(f"{base}/toggles"), ["call_id", "key"])
    maps = toggles.groupBy("call_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("toggles"))
    empty = F.create_map().cast("map<string,string>")
    return flags.join(maps, "call_id", "left").select("call_id", *FLAGS, F.coalesce("toggles", empty).alias("toggles"))


def run_merge(spark: SparkSession, source: str, node_codes: DataFrame, out_dir: str, checkpoint_dir: str,
              file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    for q in start_merge(spark, source, node_codes, out_dir, checkpoint_dir, file_glob, max_files_per_trigger):
        q.awaitTermination()
    return read_merged(spark, out_dir)
