"""Ready-to-run jobs over a folder of staged feed tables.

Each job takes a SparkSession and the folder holding the staged tables
(``stg_sales.parquet``, ``stg_customers.parquet``, ... and the landing
listings) and returns a DataFrame.  Jobs that must write intermediate tables
(mart snapshots, staging areas, stream checkpoints) write them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import checks, scd
from martforge.operators.checks import passes, union_all
from martforge.operators.scd import OPEN_END
from martforge.plans import audits, facts, history, loader, prepare, reports
from martforge.plans.calendar import dim_time
from martforge.plans.catchup import DIMENSION_TABLES
from martforge.plans.mart import Mart, rebuilt_dimension, rebuilt_mart
from martforge.plans.retail import DOMAIN_RULES, FEEDS, STAGED_TABLES, conform, fingerprint, read_sources
from martforge.session import stored, work_dir
from martforge.sources import archives, delimited, landing, staging

# Example parameters of the jobs that take a date.
EXAMPLE_BATCH = dt.date(2024, 2, 15)
EXAMPLE_AS_OF = dt.date(2024, 2, 20)
EXAMPLE_WATERMARK = dt.date(2024, 1, 19)
LANDING_ROOT = "/data/inbound"


def _mart(spark: SparkSession, root: str) -> Mart:
    """The mart rebuilt from the staged tables under ``root``; a stored rebuild of
    the same input files is reused."""
    return rebuilt_mart(spark, read_sources(spark, root), reuse_key=fingerprint(spark, root))


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One dimension rebuilt from the feeds it needs; a stored rebuild of the same files is reused."""
    key = fingerprint(spark, root, DIMENSION_TABLES[name])
    return rebuilt_dimension(spark, read_sources(spark, root), name, key)


def _loaded_dimension(spark: SparkSession, root: str, name: str, batch: dt.date | None = None) -> DataFrame:
    """One dimension after loading every batch, or as it stood after ``batch``, into a new mart."""
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    batches = loader.load_dimension(spark, read_sources(spark, root), path, name)
    if batch is not None and batch not in batches:
        raise ValueError(f"{batch} is not a loaded batch")
    return loader.state_as_of(spark, path, batch or max(batches, default=loader.FLOOR))[name]


def _wide(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The wide view of the facts, with all its columns or only those named."""
    m = _mart(spark, root)
    return facts.fact_sales_wide(m.fact_sales, m.dim_customer, m.dim_employee, m.dim_product, columns)


# --- cleaning and typing -------------------------------------------------

def parse_compact_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale date texts with their parsed date and row count."""
    return audits.parsed_values(read_sources(spark, root).sales, "salesdate", "parsed", "parse_compact_date")


def default_discount(spark: SparkSession, root: str) -> DataFrame:
    """Distinct discount texts (NULL included) with their decimal value and row count."""
    return audits.parsed_values(read_sources(spark, root).sales, "discount", "value", "default_discount", keep_null=True)


def clean_price(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product price texts with their decimal value and row count."""
    return audits.parsed_values(read_sources(spark, root).products, "price", "value", "clean_price")


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Staged product rows coerced to the staging types, repeats kept."""

    return conform(read_sources(spark, root).products, "products")


def batch_filter(spark: SparkSession, root: str, batch: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Staged sale rows of one batch, unchanged."""
    return read_sources(spark, root).sales.where(F.col("batchid") == F.lit(batch))


def one_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One typed sale row per (batch, sale id) by the fixed total order."""
    src = read_sources(spark, root)
    typed = conform(src.sales, "sales").where(F.col("salesid").isNotNull())
    from martforge.operators.dedup import one_per_key as _one

    return _one(typed, ["batchid", "salesid"], prepare.SALE_ORDER)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest product row per (batch, product id), a missing time counting as latest."""
    src = read_sources(spark, root)
    typed = conform(src.products, "products").where(F.col("productid").isNotNull())
    from martforge.operators.dedup import latest_per_key as _latest

    return _latest(typed, ["batchid", "productid"], "modifydate", prepare.PRODUCT_TIE_BREAK)


# --- lookups -------------------------------------------------------------

def customer_geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with city and country of their own batch."""
    src = read_sources(spark, root)
    typed = conform(src.customers, "customers").where(F.col("customerid").isNotNull())
    return prepare.customer_geo_lookup(typed, src.cities, src.countries)


def employee_geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows with city and country of their own batch (country id from the city)."""
    src = read_sources(spark, root)
    typed = conform(src.employee, "employee").where(F.col("employeeid").isNotNull())
    out = prepare.employee_geo_lookup(typed, src.cities, src.countries)
    return out.select("employeeid", "cityid", "batchid", "cityname", "countryid", "countryname", "countrycode")


def product_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with the category name in force for their batch."""
    src = read_sources(spark, root)
    typed = conform(src.products, "products").where(F.col("productid").isNotNull())
    out = prepare.product_category_lookup(typed, src.categories)
    return out.select("productid", "categoryid", "batchid", "categoryname")


# --- dimensions ----------------------------------------------------------

def customer_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole type 2 customer history rebuilt in one job, written as a new snapshot."""
    return _dimension(spark, root, "dim_customer")


def employee_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole type 2 employee history rebuilt in one job, written as a new snapshot."""
    return _dimension(spark, root, "dim_employee")


def product_dimension_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The type 1 product dimension rebuilt in one job, written as a new snapshot."""
    return _dimension(spark, root, "dim_product")


def fact_sales_backfill(spark: SparkSession, root: str) -> DataFrame:
    """All batches' sales loaded into an empty fact table in one job (partitioned by insert_date)."""
    return _mart(spark, root).fact_sales


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each customer."""
    return _dimension(spark, root, "dim_customer").where(F.col("is_current"))


def customer_snapshot_as_of(spark: SparkSession, root: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """Customer versions in force on ``as_of`` (start_date <= as_of < end_date)."""
    d = F.lit(as_of)
    dim = _dimension(spark, root, "dim_customer")
    return dim.where((F.col("start_date") <= d) & (d < F.col("end_date")))


def employee_snapshot_as_of(spark: SparkSession, root: str, as_of: dt.date = EXAMPLE_AS_OF) -> DataFrame:
    """Employee versions in force on ``as_of`` (start_date <= as_of <= end_date)."""
    d = F.lit(as_of)
    dim = _dimension(spark, root, "dim_employee")
    return dim.where((F.col("start_date") <= d) & (d <= F.col("end_date")))


def customer_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: number of versions, first and latest start, whether one is open."""
    dim = _dimension(spark, root, "dim_customer")
    return dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.bool_or("is_current").alias("current_open"),
    )


def scd2_expire(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version that a later batch closed."""
    dim = _dimension(spark, root, "dim_customer")
    return dim.where(~F.col("is_current")).select("customer_id", "start_date", "end_date")


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each product's surrogate key and the batch that first added it."""
    src = read_sources(spark, root)
    return history.product_keys(history.product_deliveries(src)).select("product_id", "sk_product", "first_batch")


# --- facts and reports ---------------------------------------------------

def net_line_total(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (quantity, price, discount) triples of the staged sales, priced with the
    product dimension as it stood after each sale's batch, with their net total."""
    src = read_sources(spark, root)
    sales = conform(src.sales, "sales").select("productid", "quantity", "discount", "batchid")
    deliveries = history.product_deliveries(src)
    s, d = sales.alias("s"), deliveries.select("product_id", "product_price", "batchid", "valid_until").alias("d")
    priced = s.join(
        d,
        (F.col("s.productid") == F.col("d.product_id"))
        & (F.col("d.batchid") <= F.col("s.batchid"))
        & (F.col("d.valid_until").isNull() | (F.col("s.batchid") < F.col("d.valid_until"))),
        "inner",
    ).select(F.col("s.quantity").alias("quantity"), F.col("d.product_price").alias("price"),
             F.col("s.discount").alias("discount"))
    triples = priced.where(
        F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("discount").isNotNull()
    ).distinct()
    from martforge.functions.money import net_line_total as _net

    return triples.withColumn("net_total", _net("quantity", "price", "discount"))


def fact_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Each fact with the attributes it was bound to at load time."""
    return _wide(spark, root).select(*facts.WIDE_COLUMNS)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, quantity and sale count per product category."""
    return reports.revenue_by_category(_wide(spark, root, "category_name", "quantity", "total_price"))


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, quantity, sale count and distinct customers per month of sale date."""
    return reports.revenue_by_month(_wide(spark, root, "sale_date", "customer_id", "quantity", "total_price"))


def revenue_by_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and sale count per bound customer country."""
    return reports.revenue_by_customer_country(_wide(spark, root, "customer_country_name", "quantity", "total_price"))


def revenue_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue, sale lines and transactions per salesperson."""
    return reports.revenue_by_employee(_wide(spark, root, "employee_id", "transaction_no", "quantity", "total_price"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest net revenue."""
    return reports.top_products_by_revenue(_wide(spark, root, "product_id", "product_name", "total_price"))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest net revenue."""
    return reports.top_customers_by_revenue(_wide(spark, root, "customer_id", "total_price"))


def revenue_rollup_geo(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by customer country and city with subtotals and a grand total."""
    columns = ["customer_country_name", "customer_city_name", "quantity", "total_price"]
    return reports.revenue_rollup_geo(_wide(spark, root, *columns))


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per month of sale date."""
    return reports.approx_distinct_customers_by_month(_wide(spark, root, "sale_date", "customer_id"))


def approx_net_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of net line totals."""
    return reports.approx_net_total_quantiles(_mart(spark, root).fact_sales)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that account for at least 1% of the facts."""
    m = _mart(spark, root)
    return reports.approx_top_products(m.fact_sales, m.dim_product)


def star_report(spark: SparkSession, root: str, attributes=("customer_country_name", "category_name")) -> DataFrame:
    """Fact measures summed by the named dimension attributes (by default customer
    country and product category)."""
    m = _mart(spark, root)
    dims = {"sk_customer": m.dim_customer, "sk_employee": m.dim_employee, "sk_product": m.dim_product,
            "sk_date": dim_time(spark)}
    return reports.star_report(m.fact_sales, dims, attributes)


# --- the incrementally loaded mart -----------------------------------------

def _loaded_mart_path(spark: SparkSession, root: str) -> str:
    return f"{work_dir(spark)}/mart-loaded-{fingerprint(spark, root)}"


def loaded_mart(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The mart after loading every staged batch under ``root`` in order.

    The mart lives in a folder named after the inputs' fingerprint; loading
    resumes from its batch log, so a mart that is already complete is only
    read, and one that stopped midway is finished.
    """
    src = read_sources(spark, root)
    path = _loaded_mart_path(spark, root)
    loader.load_pending_batches(spark, src, path)
    return loader.read_loaded(spark, path)


def load_pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load every staged batch into a new, empty mart; return the whole fact table."""
    src = read_sources(spark, root)
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    loader.load_pending_batches(spark, src, path)
    return loader.read_loaded(spark, path)["fact_sales"]


def load_next_batch(spark: SparkSession, root: str, after: dt.date = EXAMPLE_WATERMARK) -> DataFrame:
    """On a mart loaded up to ``after``, load the next staged batch; return the facts it adds."""
    src = read_sources(spark, root)
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    loader.load_pending_batches(spark, src, path, upto=after)
    return loader.load_next_batch(spark, src, path)


def load_batches_after(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """Start a new mart with the batches dated after ``start``; return the whole fact table."""
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    loader.load_batches_after(spark, read_sources(spark, root), path, start)
    return loader.read_loaded(spark, path)["fact_sales"]


def rollback_to_batch(spark: SparkSession, root: str, batch: dt.date = EXAMPLE_BATCH) -> DataFrame:
    """Load every staged batch into a new mart, take it back to ``batch``; return the facts that remain."""
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    loader.load_pending_batches(spark, read_sources(spark, root), path)
    loader.rollback_to_batch(spark, path, batch)
    return loader.read_loaded(spark, path)["fact_sales"]


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The type 1 product dimension after loading every batch in order."""
    return _loaded_dimension(spark, root, "dim_product")


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 customer dimension after loading every batch in order."""
    return _loaded_dimension(spark, root, "dim_customer")


def load_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 employee dimension after loading every batch in order."""
    return _loaded_dimension(spark, root, "dim_employee")


def load_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after loading every batch in order."""
    return loaded_mart(spark, root)["fact_sales"]


def load_watermark(spark: SparkSession, root: str, k: int = 60, override: dt.date | None = None) -> DataFrame:
    """The watermark after ``k`` batches were loaded in order (or ``override``)."""
    if override is not None:
        return spark.createDataFrame([(override,)], "watermark date")
    loaded_mart(spark, root)
    first_k = list(loader.loaded_batches(spark, _loaded_mart_path(spark, root)))[:k]
    return spark.createDataFrame([(max(first_k, default=loader.FLOOR),)], "watermark date")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated surrogate keys, product ids and sale ids in the loaded mart (none when sound)."""
    m = loaded_mart(spark, root)
    return union_all([
        checks.check_unique(m["dim_product"], "dim_product", "sk_product"),
        checks.check_unique(m["dim_product"], "dim_product", "product_id"),
        checks.check_unique(m["dim_customer"], "dim_customer", "sk_customer"),
        checks.check_unique(m["dim_employee"], "dim_employee", "sk_employee"),
        checks.check_unique(dim_time(spark), "dim_time", "sk_date"),
        checks.check_unique(m["fact_sales"], "fact_sales", "sales_id"),
    ])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys naming no dimension row in the loaded mart (none when sound)."""
    m = loaded_mart(spark, root)
    f = m["fact_sales"]
    return union_all([
        checks.check_references(f, "sk_date", dim_time(spark), "sk_date"),
        checks.check_references(f, "sk_customer", m["dim_customer"], "sk_customer"),
        checks.check_references(f, "sk_employee", m["dim_employee"], "sk_employee"),
        checks.check_references(f, "sk_product", m["dim_product"], "sk_product"),
    ])


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each staged feed breaking a not-null key, width or decimal rule, per rule."""
    src = read_sources(spark, root)
    return union_all([checks.rule_violations(src.table(t), rules) for t, rules in DOMAIN_RULES.items()])


# --- per-batch change classification --------------------------------------

def null_safe_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, whether each incoming customer differs from its open version, and in how many columns."""
    rows = audits.classify_deliveries(prepare.prepared_customers(read_sources(spark, root)), "customer_id",
                                      prepare.CUSTOMER_TRACKED)
    return rows.where("has_current").select(
        "batchid", "customer_id", (F.col("n_changed") > 0).alias("differs"), "n_changed"
    )


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, incoming customers whose open version differs, with their incoming values."""
    rows = audits.classify_deliveries(prepare.prepared_customers(read_sources(spark, root)), "customer_id",
                                      prepare.CUSTOMER_TRACKED)
    return rows.where(F.col("kind") == "changed").select("batchid", "customer_id", *prepare.CUSTOMER_TRACKED)


def new_or_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, incoming customers that open a version: 'new' or 'changed'."""
    rows = audits.classify_deliveries(prepare.prepared_customers(read_sources(spark, root)), "customer_id",
                                      prepare.CUSTOMER_TRACKED)
    return rows.where(F.col("kind").isNotNull()).select("batchid", "customer_id", "kind")


def unseen_or_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, incoming employees never seen before ('unseen') or differing from their open version."""
    rows = audits.classify_deliveries(prepare.prepared_employees(read_sources(spark, root)), "employee_id",
                                      prepare.EMPLOYEE_TRACKED)
    kind = F.when(F.col("kind") == "new", F.lit("unseen")).otherwise(F.col("kind"))
    return rows.where(F.col("kind").isNotNull()).select("batchid", "employee_id", kind.alias("kind"))


def dimension_projection(spark: SparkSession, root: str, batch: dt.date = EXAMPLE_BATCH) -> DataFrame:
    """One batch's enriched customer rows under dimension names with opening validity columns."""
    src = read_sources(spark, root)
    typed = conform(src.customers, "customers").where(
        F.col("customerid").isNotNull() & (F.col("batchid") == F.lit(batch))
    )
    geo = prepare.customer_geo_lookup(typed, src.cities, src.countries)
    return prepare.dimension_projection_customers(geo).drop("batchid").select(
        "*", F.lit(batch).alias("start_date"), F.lit(OPEN_END).alias("end_date"), F.lit(True).alias("is_current")
    )


def scd2_insert(spark: SparkSession, root: str, batch: dt.date = EXAMPLE_BATCH) -> DataFrame:
    """The customer versions that ``batch`` opens, with their validity columns."""
    src = read_sources(spark, root)
    before = src.where_batch(F.col("batchid") < F.lit(batch))
    state = history.customer_versions(before)
    incoming = prepare.prepared_customers(src.where_batch(F.col("batchid") == F.lit(batch))).drop("batchid")
    classified = scd.scd2_classify(incoming, state, "customer_id", prepare.CUSTOMER_TRACKED)
    return classified.where(F.col("kind").isNotNull()).select(
        "customer_id", *prepare.CUSTOMER_TRACKED, F.lit(batch).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"), F.lit(True).alias("is_current"),
    )


def scd1_upsert(spark: SparkSession, root: str, batch: dt.date = EXAMPLE_BATCH) -> DataFrame:
    """The product dimension after upserting ``batch`` onto the dimension of the batches before it."""
    src = read_sources(spark, root)
    before = src.where_batch(F.col("batchid") < F.lit(batch))
    before.categories = src.categories
    state = history.product_dimension(before)
    one = src.where_batch(F.col("batchid") == F.lit(batch))
    one.categories = src.categories
    incoming = prepare.prepared_products(one).drop("batchid").withColumn("insert_date", F.lit(batch))
    return scd.scd1_upsert(state, incoming, "product_id", "sk_product")


# --- audits of the loaded facts -------------------------------------------

def exclude_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids re-sent after the batch that loaded them, and whether the re-sent rows differ."""
    src = read_sources(spark, root)
    typed = prepare.typed_sales(src).where(F.col("salesid").isNotNull())
    loaded = facts.first_deliveries(src).select(
        "salesid", F.col("batchid").alias("loaded_batch"),
        F.struct(*[F.col(c) for c in prepare.SALE_ORDER]).alias("_loaded"),
    )
    later = typed.join(loaded, "salesid").where(F.col("batchid") > F.col("loaded_batch"))
    same = F.struct(*[F.col(c) for c in prepare.SALE_ORDER]).eqNullSafe(F.col("_loaded"))
    return later.groupBy("batchid", "salesid").agg(
        F.first("loaded_batch").alias("loaded_batch"), F.bool_or(~same).alias("changed")
    )


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per sales batch: staged, rejected, repeated, re-sent and added rows, unmatched keys, net total."""
    src = read_sources(spark, root)
    ok = passes(DOMAIN_RULES["sales"])
    staged = src.sales.groupBy("batchid").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("_passing"),
    )
    ids = src.sales.where(ok).select("batchid", "salesid").distinct()
    first = ids.groupBy("salesid").agg(F.min("batchid").alias("_first"))
    per_batch = ids.join(first, "salesid").groupBy("batchid").agg(
        F.count(F.lit(1)).alias("_ids"), F.count_if(F.col("batchid") > F.col("_first")).alias("resent")
    )
    fact = _mart(spark, root).fact_sales
    added = fact.groupBy(F.col("insert_date").alias("batchid")).agg(
        F.count(F.lit(1)).alias("added"),
        F.count_if(F.col("sk_customer").isNull()).alias("no_customer"),
        F.count_if(F.col("sk_employee").isNull()).alias("no_employee"),
        F.count_if(F.col("sk_product").isNull()).alias("no_product"),
        F.count_if(F.col("sk_date").isNull()).alias("no_date"),
        F.sum("total_price").cast("decimal(28,2)").alias("net_total"),
    )
    zero = F.lit(0).cast("bigint")
    out = staged.join(per_batch, "batchid", "left").join(added, "batchid", "left")
    return out.select(
        "batchid", "staged", "rejected",
        (F.col("_passing") - F.coalesce(F.col("_ids"), zero)).alias("repeats"),
        F.coalesce(F.col("resent"), zero).alias("resent"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("added", "no_customer", "no_employee", "no_product", "no_date")],
        "net_total",
    )


def staged_counts_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Row and distinct-key counts of every feed in every batch."""
    return audits.staged_counts_by_batch(read_sources(spark, root), STAGED_TABLES)


def duplicate_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids delivered more than once, with counts of rows, batches and distinct contents."""
    return audits.duplicate_sales_audit(read_sources(spark, root).sales)


def bad_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sale rows that cannot be loaded as they stand, with their reasons, written to their own table."""
    bad = audits.bad_sales_quarantine(read_sources(spark, root).sales)
    path = f"{work_dir(spark)}/quarantine-{uuid.uuid4().hex}"
    bad.write.mode("overwrite").partitionBy("batchid").parquet(path)
    return spark.read.parquet(path).select(*bad.columns)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price per product and delivering batch, with the previous price and whether it changed."""
    return audits.product_price_history(latest_per_key(spark, root))


def late_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: facts, undated facts, facts over 3 and 60 days late, and the largest lag."""
    wide = _wide(spark, root, "sale_date", "insert_date")
    lag = F.datediff("insert_date", "sale_date")
    return wide.groupBy("insert_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("sale_date").isNull()).alias("no_date"),
        F.count_if(lag > 3).alias("late"),
        F.count_if(lag > 60).alias("very_late"),
        F.max(lag).alias("max_lag_days"),
    )


def unmatched_sales_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per load date and lookup, facts without a key, split by NULL feed value or unknown value."""
    src = read_sources(spark, root)
    fact = _mart(spark, root).fact_sales.where("sk_customer is null or sk_employee is null or sk_product is null or sk_date is null")
    rows = facts.first_deliveries(src, fact).select(
        F.col("salesid").alias("sales_id"), "customerid", "salespersonid", "productid", "salesdate"
    )
    joined = fact.join(rows, "sales_id")
    lookups = [
        ("customer", "customerid", "sk_customer"),
        ("employee", "salespersonid", "sk_employee"),
        ("product", "productid", "sk_product"),
        ("date", "salesdate", "sk_date"),
    ]
    stacked = joined.select(
        "insert_date",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("key_name"),
                     F.when(F.col(feed).isNull(), F.lit("null_in_feed"))
                     .when(F.col(sk).isNull(), F.lit("unknown")).alias("reason"))
            for name, feed, sk in lookups
        ])).alias("u"),
    ).select("insert_date", "u.key_name", "u.reason").where(F.col("reason").isNotNull())
    return stacked.groupBy("insert_date", "key_name", "reason").agg(F.count(F.lit(1)).alias("n"))


def late_arriving_links(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose customer, employee or product arrived in a later batch, written as a table of corrections."""
    src, m = read_sources(spark, root), _mart(spark, root)
    first = prepare.prepared_products(src).groupBy("product_id").agg(F.min("batchid").alias("first_batch"))
    products = m.dim_product.select("product_id", "sk_product").join(first, "product_id")
    links = audits.late_arriving_links(m.fact_sales, facts.first_deliveries(src), m.dim_customer, m.dim_employee, products)
    return stored(links, "late-arriving-links")


def surrogate_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per fact: its batch, date key, the start of the bound customer and employee versions, product found."""
    m = _mart(spark, root)
    c = m.dim_customer.select("sk_customer", F.col("start_date").alias("customer_start_date"))
    e = m.dim_employee.select("sk_employee", F.col("start_date").alias("employee_start_date"))
    return m.fact_sales.join(c, "sk_customer", "left").join(e, "sk_employee", "left").select(
        "sales_id", F.col("insert_date").alias("batchid"), "sk_date", "customer_start_date",
        "employee_start_date", F.col("sk_product").isNotNull().alias("product_found"),
    )


# --- landing, archives and staging ----------------------------------------

def _listing(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/landing_files.parquet")


def _archives(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/landing_archives.parquet")


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Feed files of every dated batch folder in the landing listing."""
    return landing.batch_manifest(_listing(spark, root), LANDING_ROOT)


def feed_routing(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files of known feeds with their staging table and delimiter."""
    return landing.feed_routing(batch_manifest(spark, root))


def next_batch(spark: SparkSession, root: str, after: dt.date = EXAMPLE_WATERMARK) -> DataFrame:
    """The earliest batch folder after ``after``; fails when none is pending."""
    return spark.createDataFrame([(landing.next_batch(batch_manifest(spark, root), after),)], "batch_date date")


def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Which batch each staging table holds after each batch is staged in order."""
    return landing.staging_refresh(feed_routing(spark, root), staging.STAGING_TABLES)


def stage_next_batch(spark: SparkSession, root: str, after: dt.date = EXAMPLE_WATERMARK) -> DataFrame:
    """Stage the batch after ``after``: tables its files touch are replaced with its typed
    rows, others keep what they held.  The staged feed tables stand in for the files."""
    routed = feed_routing(spark, root).cache()
    src = read_sources(spark, root)
    feed_rows = {t: src.table(t) for t in staging.STAGING_TABLES}
    area = f"{work_dir(spark)}/staging-{uuid.uuid4().hex}"
    held = landing.staging_refresh(routed.where(F.col("batch_date") <= F.lit(after)), staging.STAGING_TABLES)
    before = held.where(F.col("batch_date") == held.agg(F.max("batch_date")).first()[0])
    staging.stage_tables(spark, feed_rows, {r["table_name"]: r["held_batch"] for r in before.collect()
                                            if r["held_batch"] is not None}, area)
    batch = landing.next_batch(routed, after)
    touched = routed.where(F.col("batch_date") == F.lit(batch)).select("table_name").distinct().collect()
    staging.stage_tables(spark, feed_rows, {r["table_name"]: batch for r in touched}, area)
    routed.unpersist()
    return staging.staging_summary(spark, area, staging.STAGING_TABLES)


def archive_extract(spark: SparkSession, root: str) -> DataFrame:
    """Safe file members under 'export/' of every landing archive, top folder stripped."""
    return archives.archive_extract(_archives(spark, root), "export/")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased header names of every CSV member, in file order."""
    return delimited.normalize_headers(archives.archive_pieces(_archives(spark, root), "export/")).select("archive_path", "member_path", "columns")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data record of every CSV member as a map from header name to field text."""
    return delimited.csv_scan(archives.archive_pieces(_archives(spark, root), "export/"))


def header_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """CSV members whose header differs from their feed's layout, set aside with their content in a table of their own."""
    pieces = archives.archive_pieces(_archives(spark, root), "export/")
    path = f"{work_dir(spark)}/misaligned-{uuid.uuid4().hex}"
    delimited.set_misaligned_aside(pieces, path)
    return spark.read.parquet(path).where("piece_no = 0").select("archive_path", "member_path", "feed", "expected", "found")


def stamp_batch(spark: SparkSession, root: str) -> DataFrame:
    """The batch date of every parsed record, from its folder name."""
    return delimited.stamp_batch(csv_scan(spark, root))


def staging_append(spark: SparkSession, root: str) -> DataFrame:
    """Parsed sales records appended, bound by column name, to a new typed sales staging table."""
    records = csv_scan(spark, root)
    sales = records.where(F.split_part(F.substring_index("member_path", "/", -1), F.lit("."), F.lit(2)) == "sales")
    stamped = sales.join(delimited.stamp_batch(sales), ["archive_path", "member_path", "record_no"])
    path = f"{work_dir(spark)}/staging-sales-{uuid.uuid4().hex}"
    return staging.staging_append(stamped, path)


def domain_violations_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and domain rule, how many staged rows break it (zero counts of
    delivered feeds included): the report the loader writes with every batch,
    for following rejected rows over time."""
    src = read_sources(spark, root)
    return union_all([
        checks.rule_violations(src.table(t), rules, by=["batchid"]) for t, rules in DOMAIN_RULES.items()
    ])


def domain_report_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and domain rule, the counts that the loader wrote with the batch."""
    loaded_mart(spark, root)
    report = spark.read.parquet(f"{_loaded_mart_path(spark, root)}/domain_report")
    return report.select(F.col("batch_date").alias("batchid"), "table_name", "column_name", "rule", "checked", "violations")


def load_dim_snapshot_as_of_batch(spark: SparkSession, root: str, batch: dt.date = EXAMPLE_BATCH) -> DataFrame:
    """The customer dimension as it stood right after ``batch`` was loaded."""
    return _loaded_dimension(spark, root, "dim_customer", batch)


# Feeds of the zip exports: those of the landing folder and the web shop's sales.
EXPORT_FEEDS = FEEDS | {"websales": ("sales", ",")}


def load_export_archives(spark: SparkSession, root: str) -> DataFrame:
    """Unpack zip exports of feed files and load every batch they hold into a new mart; return the facts.

    A member belongs to the batch of its top folder when its file name starts with that date.
    """
    exports = spark.read.parquet(f"{root}/export_archives.parquet")
    name, folder = F.substring_index("member_path", "/", -1), F.substring_index("member_path", "/", 1)
    members = archives.archive_pieces(exports, "export/").where(name.startswith(folder))
    scanned = delimited.csv_scan(members, EXPORT_FEEDS).withColumn("batchid", F.try_to_date(folder, "yyyyMMdd"))
    records = stored(scanned.where(folder.rlike("^[0-9]{8}$") & F.col("batchid").isNotNull()), "export-records")
    path = f"{work_dir(spark)}/mart-{uuid.uuid4().hex}"
    loader.load_pending_batches(spark, staging.sources_from_records(records, EXPORT_FEEDS), path)
    return loader.read_loaded(spark, path)["fact_sales"]


def check_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per batch folder and feed, whether the announced files arrived."""
    return landing.check_delivery(batch_manifest(spark, root), spark.read.parquet(f"{root}/delivery_notes.parquet"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the five products most often sold in the same transaction."""
    m = _mart(spark, root)
    return reports.bought_together(m.fact_sales, m.dim_product)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months."""
    return reports.customer_retention(_wide(spark, root, "sale_date", "customer_id"))


def sales_calendar_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales with running month and year totals, days without sales included."""
    return reports.sales_calendar_report(_mart(spark, root).fact_sales, dim_time(spark))
