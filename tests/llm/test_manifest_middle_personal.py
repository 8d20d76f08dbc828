"""The manifest, fill-in-the-middle and personal-data operators against brute-force versions on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm import jobs, merkle, middle_filling, personal_data

LONG = "é" * 100_000 + "\n" + "w " * 20_000


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def binary_tree(leaves):
    """Top digest and each leaf's siblings, bottom up."""
    paths, nodes = [[] for _ in leaves], leaves
    for level in range(len(leaves).bit_length() + 1):
        if len(nodes) == 1:
            break
        for i, path in enumerate(paths):
            other = (i >> level) ^ 1
            path += nodes[other:other + 1]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 9])
def test_manifest_equals_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i, "de" if i % 3 else None, f"text {i}" if i % 5 else None) for i in range(21)] + [(50, "é", LONG), (51, "", ""), (52, "ê", "b"), (53, "ê", "c")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, text string, root string").repartition(3)
    proved = merkle.merkle_manifest(table, ["doc_id", "lang", "text"], carry=["root"])
    got = {r.doc_id: tuple(r)[1:] for r in proved.toDF("doc_id", "carried", "leaf", "subroot", "root", "path").select(
        "doc_id", "carried", "leaf", "subroot", "root", merkle.siblings(F.col("path")), merkle.fold(F.col("leaf"), F.col("path"))).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0], sha(*map(value, r))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: binary_tree([leaf for _, leaf in groups[g]]) for g in order}
    root, above = binary_tree([trees[g][0] for g in order])
    want = {i: ("clash", leaf, trees[g][0], root, "".join(path + up), root)
            for g, up in zip(order, above) for (i, leaf), path in zip(groups[g], trees[g][1])}
    assert got == want


def test_manifest_of_odd_tables(spark):
    kind = "doc_id long, lang string, text string"
    assert merkle.merkle_manifest(spark.createDataFrame([], kind), ["text"]).collect() == []
    alone = merkle.merkle_manifest(spark.createDataFrame([(1, None, None)], kind), ["doc_id", "text"]).first()
    assert alone.leaf == alone.subroot == alone.root == sha("1:1-") and alone.path == []
    repeated = merkle.merkle_manifest(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x")], kind), ["text"])
    assert repeated.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3


def test_tampered_documents_fail_their_proof(spark, sf001):
    got = jobs.document_manifest(spark, sf001).join(jobs.read_table(spark, sf001, "documents").select("doc_id", "n_chars"), "doc_id")
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    assert 0 < got.where(changed).count() < got.count()
    assert got.where(changed == F.col("verified")).count() == 0


def test_moved_middles_equal_brute_force(spark):
    texts = {1: None, 2: "", 3: "\n", 4: "a\n\n\nb", 5: "x<S>\ny", 6: "<\n<P\nS>\n<M", 7: "ä\n€uro\n😀\n\n", None: "q\nr", 8: LONG} | {
        i: "\n".join(f"line {k} é" for k in range(i % 7)) for i in range(10, 60)}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(4, texts[4], "clash")]
    moved = middle_filling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(2))
    got = moved.withColumn("restored", middle_filling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        draw = [int(sha("7:", "" if r.doc_id is None else str(r.doc_id))[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text):
            want = "plain", None, None, text
        elif draw[3] % 100 < 50:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (len(units), *want, text)
    for unit, pattern in (("sentence", r"[^\n.!?]*[\n.!?]|[^\n.!?]+"), ("word", r"[^\s]*\s|[^\s]+")):
        table = spark.createDataFrame([(1, "One. Two three!\nFour? é"), (2, None)], "doc_id long, text string")
        assert {r.doc_id: r.n for r in middle_filling.fill_in_middle(table, unit=unit).collect()} == {1: len(re.findall(pattern, "One. Two three!\nFour? é")), 2: 0}
    assert middle_filling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def known_formats(text):
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            luhn = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn,
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), list(BASE).index(kind), m.end()))
    return sorted(found)


def test_personal_data_equals_brute_force_and_learns_contexts(spark):
    # Made-up identifiers and random strings of the characters that they are made of.
    rng = random.Random(3)
    texts = {-1: None, -2: "", -3: "a@b.com_x@y.zz é 1.2.3.4.5.6.7.8 300.1.1.1 0255.01.1.1", -4: "4444 4444-4444 4448 9" * 2000, -5: "7" * 100_000,
             -6: "+1 (222) 333-4444) +12 +1..2 +123456789012345678", -7: "😀 a@b@c.d 4111111111111111 + 1.1.1.1"}
    texts |= {i: "".join(rng.choice("ab1.2@+- ()_9") for _ in range(200)) for i in range(200)}
    texts |= {1000 + i: f"blah w{i} please call my landline +1 222 333-44{i:02d} soon" for i in range(5)}
    texts |= {2000: "we call my landline 0171/5550123 daily", 2001: "order 0171/5550199 daily", 2002: "they call my landline 0171/5550123, or a@b.org"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(2001, texts[2001], 0), (None, "a@b.org", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3)
    got = personal_data.personal_data(table).collect()
    assert len(got) == len(rows)
    for r in got:
        base = [(s.start, s.kind, s.end) for s in r.base]
        assert base == known_formats(texts.get(r.doc_id, "a@b.org") or "")
        revealed = [s.value for s in r.spans if s not in r.base]
        assert revealed == (["0171/5550123"] if r.doc_id in (2000, 2002) else []) and len(r.spans) == len(r.base) + len(revealed)
    assert personal_data.personal_data(table.limit(0)).collect() == []
    alone = personal_data.personal_data(spark.createDataFrame([(1, "é a@b.org")], "doc_id long, text string")).select(personal_data.span_text(F.col("spans"))).first()
    assert alone[0] == "email:2:9"


def test_personal_data_job_counts_each_kind(spark, tmp_path):
    # Made-up identifiers.
    texts = {1: "a@b.org, c@d.org and 1.2.3.4", 2: "+1 222 333 4444 or 1.1.1.1, 2.2.2.2, 3.3.3.3", 3: "4111111111111111 e@f.org", 4: None, 5: "4111 1111 1111 1111"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.document_personal_data(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        base, row = known_formats(text or ""), got[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in base) for k in range(4)]
        assert row.base_sha256 == sha(",".join(f"{list(BASE)[kind]}:{start}:{end}" for start, kind, end in base))
