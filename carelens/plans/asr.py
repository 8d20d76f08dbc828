"""Speech-recognizer log jobs: event lines, key-value pairs, typed events,
the dated daily load with its rejects table, and per-server daily counts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import logs
from carelens.session import scratch_path
from carelens.sources.tables import append_dated, read_table, write_parquet

EVENT_COLUMN_NAMES = [c for c, _ in logs.EVENT_COLUMNS]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speech_log_lines")


def asr_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.filter_log_events(lines(spark, data_dir)).select("file_path", "line_no", "line")


def asr_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_key_values(asr_event_lines(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.speech_events(lines(spark, data_dir))[0]


def asr_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.events_of_kind(_events(spark, data_dir), "start")


def asr_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.events_of_kind(_events(spark, data_dir), "end")


def asr_recognition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.events_of_kind(_events(spark, data_dir), "result")


def asr_recognition_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recognition start with its end on the same channel, to find slow and unfinished recognitions."""
    events = _events(spark, data_dir).where(F.col("kind").isin("start", "end")).select("kind", "server", "chan", "time", "endr")
    # Written once, so that the costly parsing runs once and not again in every later expression.
    events = spark.read.parquet(write_parquet(events, scratch_path(spark, "recognition-events")))
    return logs.recognition_turns(events.where("kind = 'start'"), events.where("kind = 'end'"))


def today_yyyymmdd() -> int:
    return int(datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d"))


def daily_load(spark: SparkSession, data_dir: str, run_date: int, out_dir: str, rejects_dir: str) -> DataFrame:
    """Loads all event lines as typed rows stamped with the load date.

    Rows go under ``out_dir/yyyymmdd=<run_date>`` (a rerun of the same date
    replaces that partition) and rejected lines under
    ``rejects_dir/yyyymmdd=<run_date>``. Returns the loaded partition.
    """
    events, rejects = logs.speech_events(lines(spark, data_dir))
    append_dated(rejects, rejects_dir, run_date)
    return append_dated(events.select(*EVENT_COLUMN_NAMES), out_dir, run_date)


def asr_log_daily_load(spark: SparkSession, data_dir: str, run_date: int | None = None,
                       out_dir: str | None = None, rejects_dir: str | None = None) -> DataFrame:
    return daily_load(spark, data_dir, run_date or today_yyyymmdd(),
                      out_dir or scratch_path(spark, "asr-events"), rejects_dir or scratch_path(spark, "asr-rejects"))


def events_per_server_day(loaded: DataFrame) -> DataFrame:
    """Rows per server, event day (from the first eight characters of time) and event type."""
    day = F.try_to_date(F.substring("time", 1, 8), "yyyyMMdd")
    day = F.when(F.substring("time", 1, 8).rlike(r"^[0-9]{8}$"), day)
    return loaded.groupBy("server", day.alias("event_date"), "evnt").agg(F.count(F.lit(1)).alias("n"))


def asr_events_per_server_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_per_server_day(_events(spark, data_dir))


# Reference SQL (DuckDB over the raw tables).
ASR_EVENT_LINES_SQL = """
SELECT file_path, line_no, line FROM speech_log_lines
WHERE contains(line, 'EVNT=SWIrcst') OR contains(line, 'EVNT=SWIrcnd') OR contains(line, 'EVNT=SWIrslt')"""


def asr_log_stream_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rejects_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Streams the log table into the event table (load_date = day the batch ran)."""
    from carelens.streaming.asr_stream import run_load
    base = scratch_path(spark, "asr-stream")
    return run_load(spark, f"{data_dir.rstrip('/')}/speech_log_lines*.parquet", out_dir or f"{base}/events",
                    rejects_dir or f"{base}/rejects", checkpoint_dir or f"{base}/checkpoints")
