"""Keep one row per key by a total order.

Implemented as ``groupBy(key).agg(min(struct(order..., row)))``: a single
shuffle with map-side partial aggregation, so many copies of one key are
collapsed before they cross the network and no group is held whole in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.ordering import asc_nulls_last_key, desc_nulls_first_key, sort_struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by the ``order`` fields.

    ``order`` is a list of columns compared ascending (build it with the
    helpers in :mod:`martforge.functions.ordering`); those given by name cross
    the network once, not once more with the rest of the row.  Columns keep
    their names, types and positions.
    """
    row, fields = sort_struct(order, [c for c in df.columns if c not in keys])
    picked = df.groupBy(*keys).agg(F.min(row).alias("_first"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_first.{fields[c]}").alias(c) for c in df.columns]
    )


def one_per_key(df: DataFrame, keys: Sequence[str], tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: first by the other columns (or ``tie_break``) ascending, NULLs last."""
    rest = list(tie_break) if tie_break is not None else [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, asc_nulls_last_key(rest))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_break: Sequence[str]
) -> DataFrame:
    """One row per key with the greatest ``time_col``, NULL ranking above every time.

    Ties are broken by ``tie_break`` ascending, NULLs last.
    """
    return first_per_key(df, keys, desc_nulls_first_key(time_col) + asc_nulls_last_key(tie_break))
