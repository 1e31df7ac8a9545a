"""Web archives: captures written as WARC records, read back, and merged into one index of capture histories.

Spark's text writer ends every row with the two line ends that close a WARC record, so archives land wherever Spark can write.
Each task that reads archives sorts its own captures by URL key and time. Such runs are cut at common borders, and in each
range a loser tree merges all runs' parts.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.layout import saved

#: Payloads of at least this many bytes are stored once; further captures of the same bytes refer to that record.
LEAST_SHARED = 1000
#: Bytes of captures in one archive before compression, about, and captures sampled for each border between ranges.
ARCHIVE_BYTES = 16 << 20
BORDER_SAMPLE = 50

CAPTURE = "page_id long, url string, captured_at timestamp, payload_bytes long, payload_digest string, record_type string, refers_to long"
_ORDER = ("url_key", "captured_at", "page_id")


def write_archives(captures: DataFrame, folder: str) -> None:
    """Writes captures (page_id, url, captured_at, payload) as WARC 1.1 records below the folder, in gzip files.

    Of equal payloads of LEAST_SHARED bytes or more, the capture with the largest page_id holds the bytes and the others are
    revisits. A null payload is empty; null urls and times leave out their header; rows that repeat a page_id are all kept.
    """
    rows = captures.select("page_id", "url", "captured_at", F.coalesce("payload", F.lit("")).alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    holders = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("holder"))
    rows = rows.join(holders, "digest", "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("holder")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    mean = captures.select(F.avg(F.coalesce(F.octet_length("payload"), F.lit(0)) + 500)).first()[0] or 500
    options = {"lineSep": "\r\n\r\n", "maxRecordsPerFile": max(1, int(ARCHIVE_BYTES / mean)), "compression": "gzip"}
    rows.select(record.alias("value")).write.options(**options).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives below a folder; digests and sizes of stored payloads are taken from their bytes.

    Archives are plain or compressed with gzip, as a whole or record by record. Records other than responses and revisits are
    skipped; those of other writers have no page_id. An archive that ends within a record raises an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    found = files.mapInArrow(_parse, CAPTURE.replace("captured_at timestamp", "captured_at string"))
    return found.withColumn("captured_at", F.coalesce(*(F.try_to_timestamp("captured_at", F.lit(f"yyyy-MM-dd'T'HH:mm:ss{x}'Z'")) for x in (".SSSSSS", ""))))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split(" ")[0] for x in CAPTURE.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            try:
                out = list(records(_plain(content.as_buffer())))
            except (EOFError, KeyError) as problem:
                raise ValueError(f"{path}: {problem}") from problem
            columns = zip(*out, strict=True) if out else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names)


def _plain(content: pa.Buffer) -> memoryview:
    """An archive's records; compressed ones may be one gzip member each."""
    data = memoryview(content)
    return memoryview(gzip.decompress(data)) if bytes(data[:2]) == b"\x1f\x8b" else data


def records(data: memoryview) -> Iterator[tuple]:
    """The captures of an archive, with the columns of CAPTURE and times as text."""
    page = lambda urn: int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None
    at = 0
    while at < len(data):
        fields, body = _headers(data, at)
        stop = body + int(fields["content-length"])
        if stop > len(data):
            raise EOFError("the archive ends within a record")
        at, kind = stop + 4, fields["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            http, body = _headers(data, body)
        digest, size = fields.get("warc-payload-digest", "")[5:], int(http.get("content-length", 0))
        if kind == "response":
            digest, size = hashlib.sha1(data[body:stop], usedforsecurity=False).hexdigest(), stop - body
        yield page(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields.get("warc-date"), size, digest, kind, page(fields.get("warc-refers-to"))


def _headers(data: memoryview, at: int) -> tuple[dict[str, str], int]:
    """Header fields that begin at a byte, by lower-case name, and where what follows them begins."""
    size = 1024
    while (end := bytes(data[at : at + size]).find(b"\r\n\r\n")) < 0:
        if at + size >= len(data):
            raise EOFError("the archive ends within a header")
        size *= 4
    lines = bytes(data[at : at + end]).decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}, at + end + 4


def url_key(url: str | None) -> str:
    """The URL with its host turned round, so that a site's pages sort together: org,example)/path."""
    host, rest = re.match(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)(.*)", url or "", re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + rest


def capture_histories(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """The captures with url_key, history_range and history_position; sorted by these two they stand in global order.

    The order is by URL key, time and page_id, with missing values first. A URL with very many captures spans several ranges.
    """
    # times travel as numbers, since a packed run would keep the name of the session's time zone
    captures = saved(captures.withColumn("captured_at", F.unix_micros("captured_at")))
    ranges = ranges or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = captures.orderBy(F.xxhash64("page_id", "url")).limit(ranges * BORDER_SAMPLE).select("url", "captured_at", "page_id").toArrow()
    keys = sorted(_keys(sample))
    borders = keys[BORDER_SAMPLE::BORDER_SAMPLE]
    runs = captures.mapInArrow(_runs(borders), "history_range int, run binary")
    schema = captures.schema.simpleString()[7:-1]
    merged_runs = runs.groupBy("history_range").applyInArrow(_merge, f"{schema},url_key:string,history_range:int,history_position:long")
    return merged_runs.withColumn("captured_at", F.timestamp_micros("captured_at"))


def _keys(table: pa.Table) -> list[tuple[str, int, int]]:
    low = -(1 << 63)
    times = [low if x is None else x for x in table["captured_at"].to_pylist()]
    return [(url_key(u), t, low if p is None else p) for u, t, p in zip(table["url"].to_pylist(), times, table["page_id"].to_pylist(), strict=True)]


def _runs(borders: list[tuple[str, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch as a sorted run, cut at the borders."""
    from bisect import bisect_right

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = _keys(table)
            order = sorted(range(len(keys)), key=keys.__getitem__)
            table = table.take(order)
            place, start = [bisect_right(borders, keys[i]) for i in order], 0
            out = []
            while start < len(place):
                stop = bisect_right(place, place[start])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as stream:
                    stream.write_table(table.slice(start, stop - start))
                out.append((place[start], sink.getvalue().to_pybytes()))
                start = stop
            columns = zip(*out, strict=True) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (pa.int32(), pa.binary()), strict=True)], ["history_range", "run"])

    return run


def merged(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """(run, position) of all entries of sorted runs, in order, by a tree that keeps the loser of each match.

    After an entry leaves, only its run's next one plays again, on the path to the root: one comparison a level.
    """
    end = (1,)  # after every (0, ...) key
    head = [(0, *run[0]) if run else end for run in runs]
    at, losers = [0] * len(runs), [-1] * len(runs)

    def play(run: int) -> int:
        node = (run + len(runs)) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for the other one
                losers[node] = run
                return -1
            if head[losers[node]] < head[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max((play(run) for run in range(len(runs))), default=-1)
    while winner >= 0 and head[winner] != end:
        yield winner, at[winner]
        at[winner] += 1
        run = runs[winner]
        head[winner] = (0, *run[at[winner]]) if at[winner] < len(run) else end
        winner = play(winner)


def _merge(table: pa.Table) -> pa.Table:
    parts = [pa.ipc.open_stream(x).read_all() for x in table["run"].to_pylist()]
    keys = [_keys(x) for x in parts]
    first = [0]
    for part in parts:
        first.append(first[-1] + part.num_rows)
    order = [first[run] + at for run, at in merged(keys)]
    flat = [key[0] for own in keys for key in own]
    out = pa.concat_tables(parts).take(order)
    out = out.append_column("url_key", pa.array([flat[i] for i in order], pa.string()))
    out = out.append_column("history_range", pa.array([table["history_range"][0].as_py()] * len(order), pa.int32()))
    return out.append_column("history_position", pa.array(range(len(order)), pa.int64()))
