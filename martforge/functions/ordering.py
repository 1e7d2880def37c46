"""Sort keys that encode a total order as a struct.

``min(struct(key..., payload))`` then picks the first row of each group in a
single aggregation.  Unlike a window, the aggregation combines map-side, so a
key that holds a large share of the rows does not end up whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last_key(cols: Sequence[str]) -> list[Column | str]:
    """Fields that sort like ``ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST ...``.

    The columns themselves are given by name, so that :func:`sort_struct`
    needn't hold their values a second time.
    """
    out: list[Column | str] = []
    for c in cols:
        out.append(F.col(c).isNull())
        out.append(c)
    return out


def desc_nulls_first_key(c: str) -> list[Column]:
    """Fields that sort a timestamp like ``ORDER BY c DESC NULLS FIRST``.

    The timestamp is turned into microseconds since the epoch without any time
    zone and negated, so ascending order of the fields is descending time.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{c}`)")
    return [F.col(c).isNotNull(), -micros]


def sort_struct(fields: Sequence[Column | str], payload: Sequence[str]) -> tuple[Column, dict[str, str]]:
    """A struct whose leading fields order rows and whose last fields hold the rest of the row.

    Also returns under which field each ``payload`` column is found; one that
    ``fields`` names is held once.
    """
    named = [(F.col(f) if isinstance(f, str) else f).alias(f"k{i}") for i, f in enumerate(fields)]
    held = {f: f"k{i}" for i, f in enumerate(fields) if isinstance(f, str)}
    rest = {p: f"v{i}" for i, p in enumerate(payload) if p not in held}
    return F.struct(*named, *[F.col(p).alias(v) for p, v in rest.items()]), held | rest
