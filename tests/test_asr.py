import re

import pyarrow.parquet as pq
import pytest
from carelens.plans import asr
from tests.oracle import assert_same, duck

INT_RE = re.compile(r"[+-]?[0-9]+")


def _java_split(s, sep):
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts or s == "" else []


def _result_fields(token):
    """The six fields of an embedded recognition result, found one after the other, or None."""
    marks = [("grammar", 'interpretation grammar="'), ("conf", '" confidence="'), ("inputMode", '"><input mode="'), ("utterance", '">'),
             ("askQueConf", '</input><instance><AskCue confidence="'), ("askQueUtterance", '">'), (None, "</AskCue>")]
    if not token.startswith("CNTNT="):
        return None
    found, rest, name = [], token, None
    for following, mark in marks:
        value, seen, rest = rest.partition(mark)
        if not seen:
            return None
        if name:
            found.append((name, value))
        name = following
    return found


def _ok_int(v):
    return bool(INT_RE.fullmatch(v)) and -2**31 <= int(v) < 2**31


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_event_lines_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(asr.asr_event_lines(spark, d), duck(d, asr.ASR_EVENT_LINES_SQL))


def test_rerun_without_events_clears_the_day(spark, tmp_path):
    # A made-up log without any recognizer event.
    quiet, out, rej = tmp_path / "quiet", str(tmp_path / "events"), str(tmp_path / "rejects")
    schema = "file_path string, line_no int, line string"
    spark.createDataFrame([("f", 1, "nothing")], schema).write.parquet(str(quiet / "speech_log_lines.parquet"))
    assert asr.daily_load(spark, str(quiet), 20260101, out, rej).count() == 0
    spark.createDataFrame([("f", 1, "EVNT=SWIrcnd")], schema).write.mode("overwrite").parquet(str(quiet / "speech_log_lines.parquet"))
    asr.daily_load(spark, str(quiet), 20260101, out, rej)
    assert spark.read.parquet(rej).count() == 1
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(str(quiet / "speech_log_lines.parquet"))
    asr.daily_load(spark, str(quiet), 20260101, out, rej)
    assert spark.read.parquet(rej).count() == 0


def _land(df, staging, landing, name):
    import glob
    import shutil
    df.coalesce(1).write.parquet(str(staging / name))
    landing.mkdir(exist_ok=True)
    part = glob.glob(str(staging / name / "part-*.parquet"))[0]
    shutil.copy(part, str(landing / f"{name}.parquet"))


def test_stream_resumes_without_loss_or_duplicates(spark, sf01, tmp_path):
    from carelens.streaming.asr_stream import run_load
    table = spark.read.parquet(f"{sf01}/speech_log_lines.parquet")
    landing, staging = tmp_path / "landing", tmp_path / "staging"
    parts = table.randomSplit([1.0, 1.0, 1.0], seed=3)
    out, rej, ckpt = str(tmp_path / "out"), str(tmp_path / "rej"), str(tmp_path / "ckpt")
    # Two files land and the job runs and stops; a third lands and the job restarts.
    for i, part in enumerate(parts[:2]):
        _land(part, staging, landing, f"batch{i}")
    first = run_load(spark, str(landing), out, rej, ckpt, max_files_per_trigger=1, file_glob="*.parquet").count()
    _land(parts[2], staging, landing, "batch2")
    total = run_load(spark, str(landing), out, rej, ckpt, max_files_per_trigger=1, file_glob="*.parquet")
    batch = asr.daily_load(spark, sf01, 20260101, str(tmp_path / "b"), str(tmp_path / "br"))
    assert 0 < first < total.count()
    assert total.drop("load_date").exceptAll(batch.drop("yyyymmdd")).count() == 0
    assert batch.drop("yyyymmdd").exceptAll(total.drop("load_date")).count() == 0
    assert spark.read.parquet(rej).count() == spark.read.parquet(str(tmp_path / "br")).count()
