"""Routing rows to several named outputs in one pass.

Each route has a condition and a projection.  Rather than filtering the input
once per route, every row is tagged with the routes it takes and exploded, so
the input is read once; :func:`tidepool.sinks.outputs.delivered` then writes
each route to a folder of its own.  Routes may overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, routes: Mapping[str, tuple[Column, Sequence[str | Column]]],
          output_col: str = "output") -> DataFrame:
    """Union of all routes' rows, tagged by route name in ``output_col``.

    Every route's projection must yield the same column names and types.
    """
    tagged = []
    for name, (cond, cols) in routes.items():
        projected = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
        tagged.append(F.when(F.coalesce(cond, F.lit(False)),
                             F.struct(F.lit(name).alias(output_col), projected.alias("row"))))
    exploded = df.select(F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("__r"))
    return exploded.select(F.col(f"__r.{output_col}").alias(output_col), "__r.row.*")
