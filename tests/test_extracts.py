import re

import pyarrow.parquet as pq
import pytest

from carelens.plans import extracts
from carelens.sources.delimited import read_delimited


def _java_split(s, sep):
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _brute(line):
    f = _java_split(line, "  ")
    ok = len(f) == 14 and all(re.fullmatch(r"[+-]?[0-9]+", x) and -2**31 <= int(x) < 2**31 for x in f[1:])
    return (f[0], *[int(x) for x in f[1:]], True) if ok else ("", *([0] * 13), False)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_interest_lines_match_brute_force(spark, request, folder, tmp_path):
    d = request.getfixturevalue(folder)
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in
           extracts.household_interest_load(spark, d, str(tmp_path / "out")).collect()}
    rows = pq.read_table(f"{d}/interest_lines.parquet").to_pylist()
    assert len(got) == len({(r["source_file"], r["line_no"]) for r in rows})
    for r in rows:
        assert got[(r["source_file"], r["line_no"])] == _brute(r["line"])
    with pytest.raises(Exception):
        extracts.household_interest_load(spark, d, str(tmp_path / "out"))


def test_delimited_reader(spark, tmp_path):
    # Made-up extract with a preamble, a header, quoted text and three NULL markers.
    path = tmp_path / "x.csv"
    path.write_text('title line\nsecond line\nzip_code,n,v\n"01234",5,NA\n00000,-,2.5\n,7,\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("zip_code", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("v", T.DoubleType())])
    got = sorted((tuple(r) for r in read_delimited(spark, str(path), schema, skip=2,
                                                   null_values=["NA", "", "-"]).collect()), key=str)
    assert got == sorted([("01234", 5, None), ("00000", None, 2.5), (None, 7, None)], key=str)
