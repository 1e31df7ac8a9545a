"""Writing rows out: rolling text parts, relational append and per-task store clients."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most part files in one folder of an export: what one task reads back.
FOLDER_PARTS = 10_000


class StoreClient(Protocol):
    """What a caller's client offers to :func:`write_with_clients`."""

    def write(self, rows: list[dict[str, Any]]) -> None: ...

    def close(self) -> None: ...


def write_with_clients(df: DataFrame, open_client: Callable[[int], StoreClient], chunk: int = 1000) -> None:
    """Send every row through one client per task, opened before and closed after its rows.

    ``open_client(partition_id)`` runs on the executor; credentials travel
    inside the factory the caller supplies.  Rows go out in chunks of
    ``chunk`` (the bulk size).  The client is closed even when a write fails;
    a retried task sends its rows again, so stores should be keyed.
    """
    def run(rows: Iterable) -> None:
        from pyspark import TaskContext

        client = open_client(TaskContext.get().partitionId())
        try:
            batch = []
            for row in rows:
                batch.append(row.asDict())
                if len(batch) >= chunk:
                    client.write(batch)
                    batch = []
            if batch:
                client.write(batch)
        finally:
            client.close()

    df.foreachPartition(run)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a relational table; connection settings and credentials come from the caller."""
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def export_lines(lines: DataFrame, path: str, roll_bytes: int = 1024, line_col: str = "line") -> None:
    """Write UTF-8 text part files of at most ``roll_bytes`` each, longer lines alone, into a new folder below ``path``.

    Tasks write the parts into folders of at most ``FOLDER_PARTS`` files.  All of them appear in ``path`` at once, by one
    rename, when the last task has finished; until then their folder's name starts with an underscore.  The file system is
    one that Arrow can open and that can rename folders.  :func:`tidepool.sources.text.read_parts` reads them back.
    """
    files, root = FileSystem.from_uri(path)
    name = uuid.uuid4().hex
    hidden = f"{root}/_{name}"
    files.create_dir(hidden)
    text = lines.select(F.concat(F.coalesce(F.col(line_col), F.lit("")), F.lit("\n")).alias("line"))
    written = {r.folder for r in text.mapInArrow(_write_parts(f"{path}/_{name}", roll_bytes), "folder string").collect()}
    for folder in files.get_file_info(FileSelector(hidden)):
        if folder.base_name not in written:  # left by an attempt that failed
            files.delete_dir(folder.path)
    files.move(hidden, f"{root}/{name}")


def _write_parts(path: str, roll_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes lines that end in a line feed to parts, and returns the names of their folders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(path)
        attempt, folders, parts = uuid.uuid4().hex, [], 0

        def write(part: bytes) -> None:
            nonlocal parts
            if parts % FOLDER_PARTS == 0:
                folders.append(f"{attempt}-{len(folders)}")
                files.create_dir(f"{root}/{folders[-1]}")
            with files.open_output_stream(f"{root}/{folders[-1]}/part-{parts:08d}.txt") as file:
                file.write(part)
            parts += 1

        held = b""
        for batch in batches:
            column = batch.column(0).cast(pa.large_string())
            if not len(column):
                continue
            _, offsets, text = column.buffers()
            text = memoryview(text)
            ends = memoryview(offsets).cast("q")[column.offset : column.offset + len(column) + 1].tolist()
            at = 0
            while at + 1 < len(ends):
                fits = bisect_right(ends, ends[at] + roll_bytes - len(held), at) - 1
                stop = fits if fits > at or held else at + 1
                held += text[ends[at] : ends[max(stop, at)]]
                at = max(stop, at)
                if at + 1 < len(ends):
                    write(held)
                    held = b""
        if held:
            write(held)
        yield pa.RecordBatch.from_pydict({"folder": pa.array(folders, pa.string())})

    return run


def stream_lines_out(lines: DataFrame, path: str, checkpoint: str, roll_seconds: int = 60,
                     roll_records: int = 64):
    """Streaming text parts: a new part per micro-batch (age) and every ``roll_records`` lines (size).

    The file sink's log makes a part visible only once its micro-batch commits,
    so readers never see a part twice or half-written after a restart.
    """
    return (lines.select("line").writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", roll_records)
            .trigger(processingTime=f"{roll_seconds} seconds").start())
