"""Web archives: writing WARC files, a two-level capture index, and reading by range."""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import file_system, keep, scratch_path

REVISIT_BYTES = 100
BLOCK_LINES = 2000
READ_BYTES = 4 << 20
PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the top down, then path and query. '-' stands for none."""
    if not url:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return re.sub(r"\s", "%20", url)
    return re.sub(r"\s", "%20", f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page, payload size and digest, type and reference of one record; the digest of a payload that is there is taken anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI")}


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        name, at, sink = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if not len(batch):
                continue
            if sink is None:
                fs.create_dir(path, recursive=True)
                sink = fs.open_output_stream(f"{path}/{name}", compression=None)
            keys, offsets, lengths = [], [], []
            for page_id, url, html, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                data = gzip.compress(record_bytes(page_id, url, (html or "").encode(), digest, refers_to, date), 5, mtime=0)
                sink.write(data)
                keys.append(url_key(url))
                offsets.append(at)
                lengths.append(len(data))
                at += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([f"{folder}/{name}"] * len(keys)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                             names=["key", "file", "offset", "length"])
        if sink is not None:
            sink.close()
    return run


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one WARC record for each row of ``page_id``, ``url``, ``html`` and lists the captures.

    Among equal payloads of ``REVISIT_BYTES`` or more, the one with the
    smallest page_id is a response and the others are revisits of it. Each
    partition makes one archive of separately compressed records. A repeated
    task writes a new file, and only listed files count. NULL html is an empty
    payload; a row without id is a response unless its payload occurs under an
    id; repeated rows with the smallest id are all responses.

    Returns ``key``, ``file``, ``offset`` and ``length`` of every record.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("least"), F.count("*").alias("n")).where("n > 1 and least is not null").drop("n"))
    marked = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("least")), F.col("least")).alias("refers_to"))
    return keep(marked.mapInArrow(_write(folder, date), "key string, file string, offset long, length long"), "captures")


def _index(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        name, at, sink, lines, blocks, last = f"{uuid.uuid4().hex}.idx.gz", 0, None, [], [], ""

        def close_block() -> None:
            nonlocal at
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 5, mtime=0)
            sink.write(data)
            blocks.append((lines[0][0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for line in zip(*[c.to_pylist() for c in batch.columns]):
                if sink is None:
                    fs.create_dir(path, recursive=True)
                    sink = fs.open_output_stream(f"{path}/{name}", compression=None)
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if sink is not None:
            if lines:
                close_block()
            directory = gzip.compress(json.dumps(blocks).encode(), 5, mtime=0)
            sink.write(directory)
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": f"{folder}/{name}", "first": blocks[0][0], "last": last, "offset": at, "length": len(directory)}])
    return run


def build_index(captures: DataFrame, folder: str | None = None) -> DataFrame:
    """Sorts captures by URL key into compressed blocks with a sparse directory behind them.

    A key with very many captures may span several parts. Returns one row per
    part: its file, first and last key, and where its block directory lies.
    """
    folder = folder or scratch_path(captures.sparkSession, "capture-index")
    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return keep(ordered.mapInArrow(_index(folder), "part string, first string, last string, offset long, length long"), "parts")


def _read(path: str, offset: int, length: int) -> bytes:
    fs, inner = file_system(path)
    with fs.open_input_file(inner) as f:
        f.seek(offset)
        return f.read(length)


def _look_up(parts: list[tuple]):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts = [p[2] for p in parts]
        for batch in batches:
            keys, numbers = [], []
            for url in batch.column(0).to_pylist():
                key = url_key(url)
                i = bisect.bisect_left(lasts, key)
                while i < len(parts) and parts[i][1] <= key:
                    keys.append(key)
                    numbers.append(i)
                    i += 1
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(numbers, pa.int32())], names=["key", "part"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, firsts, held, lines = None, [], [], None, {}
        for batch in batches:
            found = []
            for key, number in zip(*[c.to_pylist() for c in batch.columns]):
                if number != part:
                    part, held = number, None
                    blocks = json.loads(gzip.decompress(_read(parts[part][0], parts[part][3], parts[part][4])))
                    firsts = [b[0] for b in blocks]
                i = max(0, bisect.bisect_left(firsts, key) - 1)
                while i < len(blocks) and firsts[i] <= key:
                    if held != i:
                        held, lines = i, {}
                        for line in gzip.decompress(_read(parts[part][0], blocks[i][1], blocks[i][2])).decode().split("\n"):
                            line = json.loads(line)
                            lines.setdefault(line[0], []).append(line)
                    found += lines.get(key, [])
                    i += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, [pa.string(), pa.string(), pa.int64(), pa.int64()])],
                                             names=["key", "file", "offset", "length"])
    return deal, find


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Captures of the URLs in the first column of ``urls``, each once.

    The list of index parts (one row per sorted partition) goes to the tasks;
    they search a part's block directory and read the blocks that can hold a
    key. NULL finds captures without URL.
    """
    parts = sorted((tuple(r) for r in index.collect()), key=lambda p: (p[1], p[2]))
    deal, find = _look_up(parts)
    asked = urls.select(F.col(urls.columns[0]).cast("string")).distinct().mapInArrow(deal, "key string, part int").distinct()
    return asked.repartition("part").sortWithinPartitions("part", "key").mapInArrow(find, "key string, file string, offset long, length long")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, out, size = list(zip(*[c.to_pylist() for c in batch.columns])), [], 0
        low = 0
        while low < len(rows):
            file, start, end = rows[low][0], rows[low][1], rows[low][1] + rows[low][2]
            high = low + 1
            while high < len(rows) and rows[high][0] == file and rows[high][1] == end and end - start < READ_BYTES:
                end += rows[high][2]
                high += 1
            data = _read(file, start, end - start)
            out += [parse_record(gzip.decompress(data[o - start:o - start + n])) for _, o, n in rows[low:high]]
            low = high
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]))


def read_captures(captures: DataFrame) -> DataFrame:
    """Reads the listed records, neighbours in a file with one range read."""
    return captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset").mapInArrow(
        _records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
