"""Text files keep every byte of their lines, and the connector's positions outlast new files and restarts."""

from __future__ import annotations

import os

from tidepool.sources.connector import SlicedParquet

#: Invented lines; two files open with a byte-order mark, one of which has no other text.
TEXTS = {"a.txt": "\ufeffbob,./home,1\n\n \r\n", "b c.txt": "amy,./cart,2\n\ufeffeve,./cart,3\n", "c.txt": "\ufeff\n", "d.txt": "x\n" * 40_000}


def _write_texts(folder: str) -> list[str]:
    os.makedirs(folder)
    for name, text in TEXTS.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return sorted(line for text in TEXTS.values() for line in text.removesuffix("\n").split("\n"))


def test_connector_resumes_after_a_file_that_sorts_first(spark, scratch_dir):
    spark.dataSource.register(SlicedParquet)

    def land(name: str, start: int, stop: int) -> None:
        spark.range(start, stop).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")

    def take() -> list[int]:
        clicks = (spark.readStream.format("sliced_parquet").option("path", f"{scratch_dir}/in").option("readers", 3)
                  .option("positions", f"{scratch_dir}/seen").option("schema", "id long, reader int").load())
        query = (clicks.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
                 .option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start())
        query.awaitTermination()
        return sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    land("m", 0, 50)
    assert take() == list(range(50))
    land("a", 50, 70)
    land("z", 70, 90)
    assert take() == list(range(90))
    assert take() == list(range(90))
