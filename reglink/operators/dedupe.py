"""Keep one whole row per key: the least row by a column order, NULLs last.

Implemented as a grouped ``min`` over a struct whose fields sort NULLs last, so Spark
runs a partial aggregation before the shuffle: each map task forwards at most one
row per key, and a key that holds a third of all rows costs one row per task, not a
hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_row_per_key(
    df: DataFrame,
    keys: dict[str, Column],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key; the survivor is the least by ``order`` (code point order).

    ``keys`` maps output key names to expressions. ``order`` columns are compared in
    turn, ascending, with NULLs after every value. ``carry`` names extra columns that
    travel with the survivor; they do not take part in the ordering.
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    for j, c in enumerate(carry):
        fields.append(F.col(c).alias(f"c{j}"))
    grouped = df.select(*[e.alias(k) for k, e in keys.items()], F.struct(*fields).alias("_row"))
    best = grouped.groupBy(*keys.keys()).agg(F.min("_row").alias("_row"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_row.v{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_row.c{j}").alias(c) for j, c in enumerate(carry)]
    return best.select(*out)
