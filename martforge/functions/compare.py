"""Null-safe comparison of tracked attributes for change detection.

Changes are detected column by column with ``<=>`` rather than by hashing:
hashes skip NULLs, so ('a', NULL) and (NULL, 'a') would collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    if len(old) != len(new):
        raise ValueError("column lists differ in length")
    cond = F.lit(False)
    for o, n in zip(old, new):
        cond = cond | ~o.eqNullSafe(n)
    return cond


def n_changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """How many pairs differ, NULL equal to NULL."""
    if len(old) != len(new):
        raise ValueError("column lists differ in length")
    total = F.lit(0)
    for o, n in zip(old, new):
        total = total + F.when(o.eqNullSafe(n), 0).otherwise(1)
    return total.cast("int")
