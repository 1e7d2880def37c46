"""Aggregations over the star for reporting.

All of them start from the wide fact view, so each fact counts under the
attributes it was bound to at load time.  Group-bys combine partially before
their shuffle, and top-k reports keep only the first rows of a sorted result
(Spark plans that as a per-task top-k merged once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SUM_TYPE = "decimal(28,2)"


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").cast(SUM_TYPE).alias("quantity"),
        F.sum("total_price").cast(SUM_TYPE).alias("revenue"),
    ]


def star_report(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    attributes: Sequence[str],
) -> DataFrame:
    """Sum fact measures by any dimension attributes the caller names.

    ``dims`` maps a surrogate key column of the fact (e.g. 'sk_customer') to
    its dimension; the calendar belongs under 'sk_date'.  An attribute that
    several dimensions have is named with its dimension, as in
    'customer.is_current', and comes out as 'customer_is_current'.  Only
    dimensions that supply a requested attribute are joined, each on its
    surrogate key, and only the needed columns are read.
    """
    wanted: dict[str, list] = {}
    names = []
    for attribute in attributes:
        table, _, column = attribute.rpartition(".")
        holders = [sk for sk, d in dims.items() if column in d.columns and table in ("", sk.removeprefix("sk_"))]
        if len(holders) != 1:
            raise ValueError(f"{attribute!r} is in {len(holders)} dimensions: {holders}")
        names.append(attribute.replace(".", "_"))
        wanted.setdefault(holders[0], []).append(F.col(column).alias(names[-1]))
    out = fact.select(*wanted, "quantity", "total_price")
    for sk, columns in wanted.items():
        out = out.join(dims[sk].select(F.col(sk).alias("_sk"), *columns), F.col(sk) == F.col("_sk"), "left").drop("_sk")
    return out.groupBy(*names).agg(*_measures())


def revenue_by_category(wide: DataFrame) -> DataFrame:
    """Net revenue, quantity and sale count per product category (NULL group included)."""
    return wide.groupBy("category_name").agg(*_measures())


def revenue_by_month(wide: DataFrame) -> DataFrame:
    """Net revenue, quantity, sale count and distinct customers per month of sale date."""
    return wide.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month_id")
    ).agg(*_measures(), F.count_distinct("customer_id").alias("customers"))


def revenue_by_customer_country(wide: DataFrame) -> DataFrame:
    """Net revenue and sale count per country of the customer version each sale was bound to."""
    return wide.groupBy("customer_country_name").agg(*_measures())


def revenue_by_employee(wide: DataFrame) -> DataFrame:
    """Net revenue, sale lines and distinct transactions per salesperson."""
    return wide.groupBy("employee_id").agg(
        *_measures(), F.count_distinct("transaction_no").alias("transactions")
    )


def _top(wide: DataFrame, key: str, extra: Sequence, k: int) -> DataFrame:
    per = (
        wide.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("total_price").cast(SUM_TYPE).alias("revenue"), F.count(F.lit(1)).alias("n_sales"), *extra)
        .where(F.col("revenue").isNotNull())
    )
    top = per.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_products_by_revenue(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue (ties by product id)."""
    top = _top(wide, "product_id", [F.first("product_name").alias("product_name")], k)
    return top.select("rank", "product_id", "product_name", "revenue", "n_sales")


def top_customers_by_revenue(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net revenue over all their versions."""
    return _top(wide, "customer_id", [], k).select("rank", "customer_id", "revenue", "n_sales")


def revenue_rollup_geo(wide: DataFrame) -> DataFrame:
    """Revenue by customer country and city, with country subtotals and a grand total.

    One ``rollup`` computes all three levels from one partial aggregation;
    ``grouping()`` tells a subtotal's NULL from a NULL country or city.
    """
    rolled = wide.rollup("customer_country_name", "customer_city_name").agg(
        *_measures(),
        F.grouping("customer_country_name").alias("_gc"),
        F.grouping("customer_city_name").alias("_gt"),
    )
    level = F.when(F.col("_gc") == 1, "total").when(F.col("_gt") == 1, "country").otherwise("city")
    return rolled.select(
        level.alias("level"), "customer_country_name", "customer_city_name", "n_sales", "quantity", "revenue"
    )


def approx_distinct_customers_by_month(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month of sale date.

    The sketch is merged across tasks, so memory per group is fixed whatever
    the number of customers.  ``rsd`` is the relative standard deviation.
    """
    return (
        wide.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month_id"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est"))
    )


def approx_net_total_quantiles(fact: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of net line totals (Greenwald-Khanna sketch, merged across tasks).

    Rank error is at most 1/accuracy of the number of values.
    """
    qs = list(qs)
    vals = fact.where(F.col("total_price").isNotNull()).agg(
        F.percentile_approx("total_price", qs, accuracy).alias("v")
    )
    arr = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (
        vals.where(F.col("v").isNotNull())
        .select(F.explode(arr).alias("z"))
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("decimal(18,2)").alias("value"))
    )


def approx_top_products(fact: DataFrame, dim_product: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the facts that have a product.

    Counts per product are aggregated in one pass with map-side partial
    counts, so a product that owns a large share of the facts costs no more
    than any other.  The total joins as a one-row table, which is broadcast.
    """
    facts = fact.where(F.col("sk_product").isNotNull())
    per = facts.groupBy("sk_product").agg(F.count(F.lit(1)).alias("count_est"))
    total = facts.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    kept = (
        per.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("count_est") >= F.col("n") * F.lit(share))
    )
    keys = dim_product.select("sk_product", "product_id")
    return kept.join(keys, "sk_product").select("product_id", F.col("count_est").cast("bigint").alias("count_est"))


def bought_together(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others most often sold in the same transaction.

    A basket is the set of distinct products of a transaction, gathered in one
    shuffle.  Each pair is counted once, with partial sums before the shuffle,
    and then stands for both of its products.
    """
    sold = fact.where(F.col("transaction_no").isNotNull()).select("transaction_no", "sk_product")
    baskets = sold.join(dim_product.select("sk_product", "product_id"), "sk_product").groupBy("transaction_no").agg(
        F.collect_set("product_id").alias("basket")
    )
    products = baskets.select(F.explode("basket").alias("product_id"), "basket")
    pairs = products.select("product_id", F.explode("basket").alias("other_product_id"))
    counted = pairs.where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("together")
    )
    together = counted.selectExpr(
        "stack(2, product_id, other_product_id, other_product_id, product_id) as (product_id, other_product_id)", "together"
    )
    holding = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    best = Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id")
    ranked = together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(holding, "product_id").select(
        "product_id", "rank", "other_product_id", "together", (F.col("together") / F.col("baskets")).alias("share")
    )


def customer_retention(wide: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    month = F.trunc("sale_date", "month").alias("month")
    active = wide.where("customer_id is not null and sale_date is not null").select("customer_id", month).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    buying = active.join(cohorts, "customer_id").groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return buying.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "customers",
        "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def sales_calendar_report(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per calendar day from the first to the last dated sale, with running month and year totals."""
    daily = fact.where(F.col("sk_date").isNotNull()).groupBy("sk_date").agg(
        F.count("*").alias("n_sales"), F.sum("total_price").cast(SUM_TYPE).alias("revenue")
    )
    span = daily.agg(F.min("sk_date").alias("first"), F.max("sk_date").alias("last"))
    # One row gives the span; the calendar has one row per day.
    days = calendar.join(F.broadcast(span), F.col("sk_date").between(F.col("first"), F.col("last")))
    filled = days.join(daily, "sk_date", "left").select(
        "date", "days", "year", "month_id", "month_name", F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_TYPE).alias("revenue"),
    )

    def running(*period: str):
        return F.sum("revenue").over(Window.partitionBy(*period).orderBy("date")).cast(SUM_TYPE)

    return filled.withColumn("month_to_date", running("year", "month_id")).withColumn("year_to_date", running("year"))
