"""Appending batches to a store as a whole, each once.

Every task stages its rows where readers do not look, and hands back a token for what it staged. Once all tasks are done, one call
publishes the batch by its tokens. What a failed or repeated task has staged has no token in that call and never shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = "token string"


class StagingClient(Protocol):
    """A caller's client for one task."""

    def stage(self, rows: list[dict[str, Any]]) -> None: ...

    def seal(self) -> str:
        """Finish what was staged, and return a token that names it."""

    def close(self) -> None: ...


def append_batch(rows: DataFrame, batch_id: int, open_client: Callable[[], StagingClient],
                 publish: Callable[[int, list[str]], None], chunk: int = 1000) -> None:
    """Stage all rows, then publish them together.

    ``open_client`` runs on executors, once a task attempt; each attempt must stage in a place of its own. ``publish`` runs on
    the Spark driver. It must show all tokens at once, and do nothing for a batch_id that the store already holds: a batch is
    published again if its first publication was not recorded before a stop.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = open_client()
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk):
                    client.stage(batch.slice(start, chunk).to_pylist())
            yield pa.record_batch([pa.array([client.seal()])], names=["token"])
        finally:
            client.close()

    # One token for each task.
    publish(batch_id, [x.token for x in rows.mapInArrow(run, TOKEN).collect()])


def start_atomic_append(stream: DataFrame, checkpoint: str, open_client: Callable[[], StagingClient],
                        publish: Callable[[int, list[str]], None], available_now: bool = True):
    """Append every micro-batch of a stream to the store with :func:`append_batch`."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, open_client, publish))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
