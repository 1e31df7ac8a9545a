"""A user-written parallel connector over Parquet files, as a Python data source.

The unit of work is one row group of one file.  Units are numbered in file
and row-group order; reader ``i`` of ``n`` takes the units whose number is
``i`` modulo ``n``, so the readers' slices are disjoint, cover the input, and
are the same on every run.  Each reader reads its own row groups with Arrow
inside its task.

As a stream, the connector lists the files it has seen in the folder that the
option ``positions`` names.  The list only ever grows at its end, and the offset
is a number of units in it.  So a restarted query resumes after the last
committed unit, wherever the names of newer files sort.

Register once per session with ``spark.dataSource.register(SlicedParquet)``,
then ``spark.read.format("sliced_parquet").option("path", p).option("readers", n)
.schema(ddl).load()``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


def _open(path: str) -> tuple:
    """(file system, path on it) of a local path or a URI."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def _files(path: str, ending: str) -> list[str]:
    """The files at or below ``path`` in the order of their names; none if there is no such folder."""
    import pyarrow.fs as pafs

    fs, root = _open(path)
    prefix = f"{path.split('://')[0]}://" if "://" in path else ""
    if fs.get_file_info(root).type == pafs.FileType.File:
        return [path]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    return sorted(prefix + f.path for f in found if f.type == pafs.FileType.File and f.path.endswith(ending))


def _units(files: list[str]) -> list[tuple[str, int]]:
    """(file, row group) of all row groups."""
    import pyarrow.parquet as pq

    units = []
    for path in files:
        fs, local = _open(path)
        with fs.open_input_file(local) as handle:
            units.extend((path, group) for group in range(pq.ParquetFile(handle).num_row_groups))
    return units


class UnitList:
    """The units that a stream has seen, in the order in which it first saw their files; one small JSON file for each addition."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self) -> list[tuple[str, int]]:
        units = []
        for path in _files(self.folder, ".json"):
            fs, local = _open(path)
            with fs.open_input_stream(local) as handle:
                units.extend((file, group) for file, group in json.loads(handle.read()))
        return units

    def extend(self, path: str) -> int:
        """Add the files below ``path`` that are not listed yet; return the number of units listed by then."""
        units = self.read()
        known = {file for file, _ in units}
        new = _units([file for file in _files(path, ".parquet") if file not in known])
        if new:
            fs, root = _open(self.folder)
            fs.create_dir(root, recursive=True)
            target = f"{root}/{len(units):012d}.json"
            with fs.open_output_stream(f"{target}.new") as handle:
                handle.write(json.dumps(new).encode())
            fs.move(f"{target}.new", target)
        return len(units) + len(new)


class Slice(InputPartition):
    def __init__(self, reader: int, units: list[tuple[str, int]]):
        super().__init__(reader)
        self.reader = reader
        self.units = units


def _read_slice(part: Slice, schema: StructType, reader_col: str) -> Iterator:
    import pyarrow as pa
    import pyarrow.parquet as pq

    data_cols = [f.name for f in schema.fields if f.name != reader_col]
    for path, group in part.units:
        fs, local = _open(path)
        with fs.open_input_file(local) as handle:
            table = pq.ParquetFile(handle).read_row_group(group, columns=data_cols)
        table = table.append_column(reader_col, pa.array([part.reader] * table.num_rows, pa.int32()))
        for batch in table.select([f.name for f in schema.fields]).to_batches():
            yield batch


def _slices(units: list[tuple[str, int]], start: int, end: int, n: int) -> list[Slice]:
    return [Slice(i, [units[u] for u in range(start, end) if u % n == i]) for i in range(n)]


class SlicedReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.n = int(options.get("readers", "4"))
        self.reader_col = options.get("readerColumn", "reader")

    def partitions(self):
        units = _units(_files(self.path, ".parquet"))
        return _slices(units, 0, len(units), self.n)

    def read(self, partition: Slice):
        return _read_slice(partition, self.schema, self.reader_col)


class SlicedStreamReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.n = int(options.get("readers", "4"))
        self.reader_col = options.get("readerColumn", "reader")
        self.seen = UnitList(options["positions"])

    def initialOffset(self) -> dict:
        return {"unit": 0}

    def latestOffset(self) -> dict:
        return {"unit": self.seen.extend(self.path)}

    def partitions(self, start: dict, end: dict):
        return _slices(self.seen.read(), start["unit"], end["unit"], self.n)

    def read(self, partition: Slice):
        return _read_slice(partition, self.schema, self.reader_col)

    def commit(self, end: dict) -> None:
        """Units are immutable files; nothing to release."""


class SlicedParquet(DataSource):
    """Parquet files served by ``readers`` parallel readers with disjoint row-group slices."""

    @classmethod
    def name(cls) -> str:
        return "sliced_parquet"

    def schema(self) -> str:
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return SlicedReader(schema, self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return SlicedStreamReader(schema, self.options)
