"""Sales facts: dedup, exclusion of loaded ids, surrogate key binding, pricing.

A sale binds to the customer and employee versions and to the product price
current right after its load batch, never to versions opened later and never
to the sale date.  Binding is an equi-join on the business key with a
validity-range condition; each key has at most one version per batch, so the
matched side of the join stays small even when one customer or salesperson
owns a large share of the sales (adaptive execution splits that side's
partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.dates import date_key, date_of_key
from martforge.functions.money import net_line_total
from martforge.functions.ordering import asc_nulls_last_key
from martforge.operators.dedup import first_per_key
from martforge.plans.prepare import SALE_ORDER, typed_sales
from martforge.plans.retail import Sources

FACT_SCHEMA = (
    "sk_date int, sk_customer bigint, sk_employee bigint, sk_product bigint, sales_id bigint, "
    "transaction_no string, quantity decimal(18,2), discount decimal(6,2), total_price decimal(18,2), "
    "insert_date date"
)
FACT_COLUMNS = [
    "sk_date", "sk_customer", "sk_employee", "sk_product", "sales_id", "transaction_no",
    "quantity", "discount", "total_price", "insert_date",
]


def first_deliveries(src: Sources, of: DataFrame | None = None) -> DataFrame:
    """Per sale id, the row chosen within the first batch that delivers it in a passing row.

    One aggregation does both the within-batch choice and the first-batch
    choice, since batch is the leading sort field.  With ``of``, only the
    sales of these facts are looked up.
    """
    typed = typed_sales(src).where(F.col("salesid").isNotNull())
    if of is not None:
        typed = typed.join(of.select(F.col("sales_id").alias("salesid")), "salesid", "left_semi")
    order = ["batchid", *asc_nulls_last_key(SALE_ORDER)]
    # Most ids come once, so combining before the shuffle would sort every scanned row to drop very few.
    return first_per_key(typed.repartition("salesid"), ["salesid"], order)


# Sale ids are compared in spans of 2 ** SPAN_BITS; a load reads at most MOST_RANGES ranges of loaded ids.
SPAN_BITS = 16
MOST_SPANS = 10_000
MOST_RANGES = 50


def id_ranges(delivered: DataFrame) -> list[tuple[int, int]]:
    """Ranges that hold every ``salesid`` of ``delivered``, few and with wide gaps between them."""
    span = F.shiftright("salesid", SPAN_BITS).alias("span")
    spans = delivered.where("salesid is not null").select(span).distinct()
    found = sorted(r[0] for r in spans.limit(MOST_SPANS + 1).collect())
    if len(found) > MOST_SPANS:
        found = list(spans.agg(F.min("span"), F.max("span")).first())
        gaps = []
    else:
        gaps = sorted(((b - a, i) for i, (a, b) in enumerate(zip(found, found[1:])) if b - a > 1), reverse=True)
    ends = sorted(i for _, i in gaps[: MOST_RANGES - 1])
    firsts, lasts = [0, *(i + 1 for i in ends)], [*ends, len(found) - 1]
    return [(found[a] << SPAN_BITS, (found[b] + 1 << SPAN_BITS) - 1) for a, b in zip(firsts, lasts)] if found else []


def not_loaded(sales: DataFrame, delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """The rows of ``sales`` whose ``salesid`` is not among the ``sales_id`` of ``loaded``.

    Loaded facts are stored in the order of their ids, so the scan skips
    whatever lies outside the ranges of the ids ``delivered``: new sales have
    new ids, and a batch that sends few old ones again reads little of the rest.
    """
    if loaded.isEmpty():
        return sales
    inside = F.lit(False)
    for low, high in id_ranges(delivered):
        inside = inside | F.col("sales_id").between(low, high)
    return sales.join(loaded.where(inside).select(F.col("sales_id").alias("salesid")), "salesid", "left_anti")


def bind_sales(
    sales: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Resolve typed sale rows (with their load ``batchid``) to fact rows.

    ``customers``: customer_id, sk_customer, start_date, end_date - bound when
    start_date <= batch < end_date.  ``employees``: employee_id, sk_employee,
    start_date, end_date - bound when start_date <= batch <= end_date.
    ``products``: product_id, sk_product, product_price, valid_from,
    valid_until - bound when valid_from <= batch < valid_until (NULL = open).
    Unmatched lookups leave NULL keys; the row is kept.
    """
    s = sales.alias("s")
    c = customers.select("customer_id", "sk_customer", "start_date", "end_date").alias("c")
    e = employees.select("employee_id", "sk_employee", "start_date", "end_date").alias("e")
    p = products.select("product_id", "sk_product", "product_price", "valid_from", "valid_until").alias("p")
    b = F.col("s.batchid")
    joined = (
        s.join(
            c,
            (F.col("s.customerid") == F.col("c.customer_id"))
            & (F.col("c.start_date") <= b)
            & (b < F.col("c.end_date")),
            "left",
        )
        .join(
            e,
            (F.col("s.salespersonid") == F.col("e.employee_id"))
            & (F.col("e.start_date") <= b)
            & (b <= F.col("e.end_date")),
            "left",
        )
        .join(
            p,
            (F.col("s.productid") == F.col("p.product_id"))
            & (F.col("p.valid_from") <= b)
            & (F.col("p.valid_until").isNull() | (b < F.col("p.valid_until"))),
            "left",
        )
    )
    return joined.select(
        date_key(F.col("s.salesdate")).alias("sk_date"),
        F.col("c.sk_customer"),
        F.col("e.sk_employee"),
        F.col("p.sk_product"),
        F.col("s.salesid").alias("sales_id"),
        F.col("s.transactionnumber").alias("transaction_no"),
        F.col("s.quantity").cast("decimal(18,2)").alias("quantity"),
        F.coalesce(F.col("s.discount"), F.lit(0).cast("decimal(6,2)")).cast("decimal(6,2)").alias("discount"),
        net_line_total(F.col("s.quantity"), F.col("p.product_price"), F.coalesce(F.col("s.discount"), F.lit(0))).alias("total_price"),
        b.alias("insert_date"),
    )


def product_validity(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Product price validity ranges for binding, from the per-batch deliveries."""
    return deliveries.join(keys.select("product_id", "sk_product"), "product_id").select(
        "product_id",
        "sk_product",
        "product_price",
        F.col("batchid").alias("valid_from"),
        "valid_until",
    )


def fact_sales(src: Sources, customers: DataFrame, employees: DataFrame, products: DataFrame) -> DataFrame:
    """The whole fact table as loading every batch in order gives it."""
    return bind_sales(first_deliveries(src), customers, employees, products).select(*FACT_COLUMNS)


WIDE_ATTRIBUTES = {
    "sk_customer": ["customer_id", "customer_country_name", "customer_city_name"],
    "sk_employee": ["employee_id"],
    "sk_product": ["product_id", "product_name", "category_name"],
}


def fact_sales_wide(
    fact: DataFrame, dim_customer: DataFrame, dim_employee: DataFrame, dim_product: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Each fact with the attributes of the rows its surrogate keys name.

    With ``columns``, only these are returned, and only the dimensions that
    supply one of them are joined.

    Customer and employee attributes are those of the bound version, product
    attributes the latest (type 1).  The calendar date is computed from the
    date key, so the calendar is not joined.
    """
    columns = columns or [*WIDE_COLUMNS, "customer_city_name", "transaction_no"]
    wide = fact
    for dim, (sk, attributes) in zip((dim_customer, dim_employee, dim_product), WIDE_ATTRIBUTES.items()):
        wanted = [a for a in attributes if a in columns]
        if wanted:
            wide = wide.join(dim.select(sk, *wanted), sk, "left")
    return wide.select(*[date_of_key("sk_date").alias(c) if c == "sale_date" else c for c in columns])


WIDE_COLUMNS = [
    "sales_id", "sale_date", "customer_id", "customer_country_name", "employee_id", "product_id",
    "product_name", "category_name", "quantity", "discount", "total_price", "insert_date",
]
