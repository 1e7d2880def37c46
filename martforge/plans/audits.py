"""Audits over staged feeds and the loaded mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import parsing as P
from martforge.operators.checks import rule_violations, union_all
from martforge.plans.retail import DOMAIN_RULES, Sources, batch_dates

_PARSERS = {
    "parse_compact_date": P.parse_compact_date,
    "default_discount": P.default_discount,
    "clean_price": P.clean_price,
}


def parsed_values(df: DataFrame, column: str, value_name: str, parser: str, keep_null: bool = False) -> DataFrame:
    """Distinct raw texts of ``column`` with their parsed value and how many rows carry them.

    Rows are counted per text first (partial aggregation), so the parser runs
    once per distinct text rather than once per row.
    """
    rows = df if keep_null else df.where(F.col(column).isNotNull())
    counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.col(column), _PARSERS[parser](F.col(column)).alias(value_name), "n_rows")


def classify_deliveries(rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Each (batch, key) delivery compared with the key's open version just before it.

    After any delivery the key's open version holds that delivery's values,
    so the version open before a batch equals the key's previous delivery.
    Adds ``has_current`` (a previous delivery exists), ``n_changed`` and
    ``kind`` ('new', 'changed' or NULL for unchanged).
    """
    from pyspark.sql import Window

    by_key = Window.partitionBy(key).orderBy("batchid")
    prev = F.lag(F.struct(*[F.col(t) for t in tracked])).over(by_key)
    has_prev = F.lag("batchid").over(by_key).isNotNull()
    n = F.lit(0)
    for t in tracked:
        n = n + F.when(prev[t].eqNullSafe(F.col(t)), 0).otherwise(1)
    return (
        rows.withColumn("has_current", has_prev)
        .withColumn("n_changed", F.when(F.col("has_current"), n.cast("int")))
        .withColumn(
            "kind",
            F.when(~F.col("has_current"), F.lit("new")).when(F.col("n_changed") > 0, F.lit("changed")),
        )
    )


def staged_counts_by_batch(sources, staged_names: dict[str, str]) -> DataFrame:
    """Rows, distinct first-column keys and NULL keys of every feed in every batch."""
    from martforge.operators.checks import union_all

    frames = []
    for table, name in staged_names.items():
        df = sources.table(table)
        first = df.columns[0]
        frames.append(
            df.groupBy("batchid").agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(first).alias("keys"),
                F.count_if(F.col(first).isNull()).alias("null_keys"),
            )
        )
    return union_all(frames)


def duplicate_sales_audit(sales: DataFrame) -> DataFrame:
    """Sale ids delivered more than once: rows, batches, distinct contents, first and last batch.

    Few ids are, so they are found first and only their rows are compared.
    """
    content = [c for c in sales.columns if c not in ("salesid", "batchid")]
    repeated = sales.where(F.col("salesid").isNotNull()).groupBy("salesid").agg(F.count("*").alias("n")).where("n > 1")
    return (
        sales.join(repeated.select("salesid"), "salesid", "left_semi")
        .groupBy("salesid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("batchid").alias("n_batches"),
            # Distinct contents with NULL equal to NULL: count distinct structs,
            # which are never NULL themselves.
            F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("n_versions"),
            F.min("batchid").alias("first_batch"),
            F.max("batchid").alias("last_batch"),
        )
    )


QUARANTINE_REASONS = ["null_salesid", "missing_salesdate", "bad_salesdate", "long_transaction", "bad_discount"]


def bad_sales_quarantine(sales: DataFrame) -> DataFrame:
    """Staged sale rows that cannot be loaded as they stand, with comma-joined reasons."""
    d = F.col("salesdate")
    disc = F.col("discount")
    checks = {
        "null_salesid": F.col("salesid").isNull(),
        "missing_salesdate": d.isNull() | (d == ""),
        "bad_salesdate": d.isNotNull() & (d != "") & P.parse_compact_date(d).isNull(),
        "long_transaction": F.length("transactionnumber") > 255,
        "bad_discount": disc.isNotNull() & (disc != "") & P.to_decimal(disc, 6, 2).isNull(),
    }
    reasons = F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return sales.withColumn("reasons", reasons).where(F.col("reasons") != "")


def product_price_history(latest: DataFrame) -> DataFrame:
    """Price per (product, delivering batch) with the previous delivery's price and a change flag."""
    from pyspark.sql import Window

    by_product = Window.partitionBy("productid").orderBy("batchid")
    prev = F.lag("price").over(by_product)
    first = F.lag("batchid").over(by_product).isNull()
    return latest.select(
        "productid",
        "batchid",
        "price",
        prev.alias("previous_price"),
        F.when(first, F.lit(False)).otherwise(~prev.eqNullSafe(F.col("price"))).alias("changed"),
    )


def domain_report(src: Sources) -> DataFrame:
    """Per batch and domain rule: rows checked and rows breaking it, zeros included.

    Batches are all that any feed delivered, even where the rule's own feed
    is missing.
    """
    counts = union_all([rule_violations(src.table(t), rules, by=["batchid"], checked=True) for t, rules in DOMAIN_RULES.items()])
    rules = F.array(*[
        F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"))
        for rules in DOMAIN_RULES.values() for r in rules
    ])
    every = batch_dates(src).select("batchid", F.explode(rules).alias("r")).select("batchid", "r.*")
    zero = F.lit(0).cast("bigint")
    return every.join(counts, ["batchid", "table_name", "column_name", "rule"], "left").select(
        *every.columns, F.coalesce("checked", zero).alias("checked"), F.coalesce("violations", zero).alias("violations")
    )


def late_arriving_links(
    fact: DataFrame, sales: DataFrame, customers: DataFrame, employees: DataFrame, products: DataFrame
) -> DataFrame:
    """Facts loaded before their customer, employee or product arrived, with the dimension row that now fits.

    ``sales`` are the typed rows that the facts came from.  ``customers`` and
    ``employees`` are the type 2 dimensions; ``products`` has ``product_id``,
    ``sk_product`` and ``first_batch``.  Ids that never arrived give no row.
    """
    links = {"customer": "customerid", "employee": "salespersonid", "product": "productid"}
    unbound = fact.where(" or ".join(f"sk_{name} is null" for name in links))
    rows = unbound.join(sales.select(F.col("salesid").alias("sales_id"), *links.values()), "sales_id")
    missing = F.array(*[
        F.when(F.col(f"sk_{name}").isNull(), F.struct(F.lit(name).alias("key_name"), F.col(column).alias("business_id")))
        for name, column in links.items()
    ])
    opened = rows.select("sales_id", "insert_date", F.explode(missing).alias("link")).select(
        "sales_id", "link.key_name", "link.business_id", "insert_date"
    ).where("business_id is not null")
    first_versions = union_all([
        d.groupBy(F.lit(name).alias("key_name"), F.col(f"{name}_id").alias("business_id")).agg(
            F.min(start).alias("arrived"), F.min_by(f"sk_{name}", start).alias("surrogate_key")
        )
        for name, d, start in (
            ("customer", customers, "start_date"), ("employee", employees, "start_date"), ("product", products, "first_batch")
        )
    ])
    return opened.join(first_versions, ["key_name", "business_id"]).where(F.col("arrived") > F.col("insert_date")).select(
        "sales_id", "key_name", "business_id", "insert_date", "arrived",
        F.datediff("arrived", "insert_date").alias("days_late"), "surrogate_key",
    )
