"""Continuous load of recognizer log lines into the typed event table.

Parsing is per line and stateless, so the stream needs no state store: two
streaming queries read the same landing folder, one appending typed events
partitioned by load date, one appending rejected lines. Both use the Parquet
file sink, whose commit log together with the checkpointed source offsets
makes every input line land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import logs

LINE_SCHEMA = "file_path string, line_no int, line string"
EVENT_COLUMN_NAMES = [c for c, _ in logs.EVENT_COLUMNS]


def start_load(spark: SparkSession, source: str, out_dir: str, rejects_dir: str, checkpoint_dir: str,
               available_now: bool = True, max_files_per_trigger: int | None = None,
               file_glob: str | None = None) -> list[StreamingQuery]:
    """Starts the event and reject queries over the landing folder ``source``.

    ``file_glob`` limits which landed files are read (for example one table's
    files in a shared folder).
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    events, rejects = logs.speech_events(stream)
    typed = events.select(*EVENT_COLUMN_NAMES, F.current_date().alias("load_date"))
    queries = []
    for df, path, name, parts in ((typed, out_dir, "events", ["load_date"]), (rejects, rejects_dir, "rejects", [])):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(path))
    return queries


def run_load(spark: SparkSession, source: str, out_dir: str, rejects_dir: str, checkpoint_dir: str,
             max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Processes everything available now and returns the event table."""
    for q in start_load(spark, source, out_dir, rejects_dir, checkpoint_dir, True, max_files_per_trigger, file_glob):
        q.awaitTermination()
    return spark.read.parquet(out_dir).select(*EVENT_COLUMN_NAMES, "load_date")
