"""Integrity checks that return violations instead of enforcing constraints.

Parquet tables carry no constraints, so uniqueness, reference and domain
rules are Spark jobs whose empty result means the data is sound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A domain rule on one column: 'not_null', 'max_length' (characters) or 'fits'.

    For 'fits', ``parse`` turns the raw value into its stored type and the
    rule fails where a non-empty value does not parse.
    """

    table: str
    column: str
    kind: str
    limit: int | None = None
    parse: object = None

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "max_length":
            return c.isNotNull() & (F.length(c) > F.lit(self.limit))
        if self.kind == "fits":
            text = c.cast("string")
            return text.isNotNull() & (text != "") & self.parse(c).isNull()
        raise ValueError(f"unknown rule kind {self.kind!r}")


def passes(rules: Sequence[Rule]) -> Column:
    """True for a row that breaks none of ``rules``."""
    if not rules:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [r.broken() for r in rules])


def rule_violations(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = (), checked: bool = False) -> DataFrame:
    """One row per rule (and per ``by`` group): table_name, column_name, rule,
    violations (zero included), and with ``checked`` the number of rows looked at.

    All rules of a table are counted in one pass over it.
    """
    by = list(by)
    counts = (df.groupBy(*by) if by else df).agg(
        F.count(F.lit(1)).alias("checked"), *[F.count_if(r.broken()).alias(f"v{i}") for i, r in enumerate(rules)]
    )
    stack = ", ".join(
        f"'{r.table}', '{r.column}', '{r.kind}', v{i}" for i, r in enumerate(rules)
    )
    return counts.selectExpr(
        *by, *["checked"] * checked, f"stack({len(rules)}, {stack}) as (table_name, column_name, rule, violations)"
    ).withColumn("violations", F.col("violations").cast("bigint"))


def check_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count.

    Nearly every value is expected once, so values are dealt out before they are
    counted: partial counts would hold a row per value and save nothing.  The
    number of parts is given, as Spark would merge parts by their packed size,
    and ids pack to a fraction of what counting them takes.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.where(F.col(column).isNotNull())
        .select(column)
        .repartition(parts, column)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("n"),
        )
    )


def check_references(
    fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, key_name: str | None = None
) -> DataFrame:
    """Non-NULL ``fk`` values of ``fact`` absent from ``dim``, with their fact row count.

    Facts are counted per key value first, so the anti join only sees one row
    per distinct value.
    """
    per_value = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    keys = dim.select(F.col(dim_key).alias(fk))
    return per_value.join(keys, fk, "left_anti").select(
        F.lit(key_name or fk).alias("key_name"), F.col(fk).cast("bigint").alias("value"), F.col("n")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
