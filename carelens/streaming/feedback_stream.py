"""Word sentiment totals maintained continuously as surveys land.

The stream drops repeated surveys with a state of seen survey ids (kept
without a watermark, because a copy may arrive arbitrarily late) and keeps
running totals per date, agent and phrase in the state store. Each
micro-batch's changed totals are written under a folder named by its batch
id, so a replayed batch after a restart overwrites the same folder. Readers
take the latest batch per key (merge on read), which is the upserted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import text as tx

SURVEY_SCHEMA = ("survey_id long, complete_date timestamp_ntz, agentname string, feedback string, "
                 "adj_sentiment_score double")
KEYS = ["complete_date", "agentname", "phrase"]


def _upsert(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}"))
    return write


def start_totals(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SURVEY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["survey_id"])
    totals = tx.word_sentiment(stream)
    writer = (totals.writeStream.outputMode("update").foreachBatch(_upsert(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals: the latest written value of every key."""
    versions = spark.read.parquet(out_dir)
    latest = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("batch_id")))
    return versions.withColumn("_r", latest).where("_r = 1").select(*KEYS, "sentiment_sum", "n")


def run_totals(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    start_totals(spark, source, out_dir, checkpoint_dir, file_glob, max_files_per_trigger).awaitTermination()
    return read_totals(spark, out_dir)
