"""Incoming dimension rows of each batch, cleaned, deduplicated and enriched.

Every function works on any set of batches at once: each batch is matched
only with lookup rows of its own batch (or, for categories, the last
categories delivery at or before it), so the same code prepares one batch
for an incremental load or all batches for a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.checks import passes
from martforge.operators.dedup import latest_per_key, one_per_key
from martforge.plans.retail import DOMAIN_RULES, Sources, conform

CUSTOMER_TRACKED = [
    "customer_first_name", "customer_middle_initial_name", "customer_last_name", "customer_address",
    "customer_city_id", "customer_city_name", "customer_zipcode", "customer_country_id",
    "customer_country_name", "customer_country_code",
]
EMPLOYEE_TRACKED = [
    "employee_first_name", "employee_middle_initial", "employee_last_name", "employee_birth_date",
    "employee_gender", "employee_city_id", "employee_city_name", "employee_country_id",
    "employee_country_code", "employee_country_name", "employee_hire_date",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_price", "category_id", "category_name", "modify_datetime",
]


def passing(df: DataFrame, table: str) -> DataFrame:
    """Raw rows of ``table`` that break none of its domain rules."""
    return df.where(passes(DOMAIN_RULES[table]))


def first_cities(cities: DataFrame) -> DataFrame:
    """One city row per (batch, city id): first by name, zip code, country id, NULLs last."""
    typed = conform(cities, "cities").where(F.col("cityid").isNotNull())
    return one_per_key(typed, ["batchid", "cityid"])


def first_countries(countries: DataFrame) -> DataFrame:
    """One country row per (batch, country id): first by name, code, NULLs last."""
    typed = conform(countries, "countries").where(F.col("countryid").isNotNull())
    return one_per_key(typed, ["batchid", "countryid"])


def customer_geo_lookup(customers: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Flatten city and country onto customer rows, both matched within the row's batch.

    The country id is the country row's, so it is NULL when the city points at
    a country missing from that batch.
    """
    city = first_cities(cities).select(
        "batchid", "cityid", "cityname", "zipcode", F.col("countryid").alias("_city_country")
    )
    country = first_countries(countries).select(
        "batchid", F.col("countryid").alias("_city_country"), F.col("countryid"), "countryname", "countrycode"
    )
    return (
        customers.join(city, ["batchid", "cityid"], "left")
        .join(country, ["batchid", "_city_country"], "left")
        .select(
            "customerid", "firstname", "middleinitial", "lastname", "address", "cityid",
            "cityname", "zipcode", "countryid", "countryname", "countrycode", "batchid",
        )
    )


def employee_geo_lookup(employees: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Flatten city and country onto employee rows within their batch.

    The country id is the city's, kept even when that country is missing.
    """
    city = first_cities(cities).select("batchid", "cityid", "cityname", "countryid")
    country = first_countries(countries).select("batchid", "countryid", "countryname", "countrycode")
    return employees.join(city, ["batchid", "cityid"], "left").join(
        country, ["batchid", "countryid"], "left"
    )


def category_batch_map(product_batches: DataFrame, categories: DataFrame) -> DataFrame:
    """For each product batch, the latest batch at or before it that delivered categories.

    Both inputs are distinct batch dates, so the single-partition window
    below holds one row per batch date, not per data row.
    """
    cat_batches = categories.select(F.col("batchid").alias("_cb")).distinct()
    events = product_batches.select("batchid", F.lit(None).cast("date").alias("_cb")).unionByName(
        cat_batches.select(F.col("_cb").alias("batchid"), F.col("_cb"))
    )
    upto = Window.orderBy("batchid", F.col("_cb").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = events.withColumn("category_batch", F.last("_cb", ignorenulls=True).over(upto))
    return carried.groupBy("batchid").agg(F.max("category_batch").alias("category_batch"))


def product_category_lookup(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``categoryname``: the name of the product's category in the last
    categories delivery at or before the product's batch (smallest name if repeated)."""
    typed = conform(categories, "categories").where(F.col("categoryid").isNotNull())
    names = typed.groupBy("batchid", "categoryid").agg(F.min("categoryname").alias("categoryname"))
    names = names.withColumnRenamed("batchid", "category_batch")
    mapping = category_batch_map(products.select("batchid").distinct(), categories)
    return products.join(mapping, "batchid", "left").join(
        names, ["category_batch", "categoryid"], "left"
    ).drop("category_batch")


def prepared_customers(src: Sources) -> DataFrame:
    """Customer rows as the type 2 load sees them, one per (batch, id), under dimension names."""
    raw = passing(src.customers, "customers")
    typed = conform(raw, "customers").where(F.col("customerid").isNotNull())
    one = one_per_key(typed, ["batchid", "customerid"])
    geo = customer_geo_lookup(one, src.cities, src.countries)
    return dimension_projection_customers(geo)


def dimension_projection_customers(geo: DataFrame) -> DataFrame:
    """Rename enriched customer rows to dimension column names (plus batchid)."""
    return geo.select(
        F.col("batchid"),
        F.col("customerid").alias("customer_id"),
        F.col("firstname").alias("customer_first_name"),
        F.col("middleinitial").alias("customer_middle_initial_name"),
        F.col("lastname").alias("customer_last_name"),
        F.col("address").alias("customer_address"),
        F.col("cityid").alias("customer_city_id"),
        F.col("cityname").alias("customer_city_name"),
        F.col("zipcode").alias("customer_zipcode"),
        F.col("countryid").alias("customer_country_id"),
        F.col("countryname").alias("customer_country_name"),
        F.col("countrycode").alias("customer_country_code"),
    )


def prepared_employees(src: Sources) -> DataFrame:
    """Employee rows as the type 2 load sees them, one per (batch, id), under dimension names."""
    raw = passing(src.employee, "employee")
    typed = conform(raw, "employee").where(F.col("employeeid").isNotNull())
    one = one_per_key(typed, ["batchid", "employeeid"])
    geo = employee_geo_lookup(one, src.cities, src.countries)
    return geo.select(
        F.col("batchid"),
        F.col("employeeid").alias("employee_id"),
        F.col("firstname").alias("employee_first_name"),
        F.col("middleinitial").alias("employee_middle_initial"),
        F.col("lastname").alias("employee_last_name"),
        F.col("birthdate").alias("employee_birth_date"),
        F.col("gender").alias("employee_gender"),
        F.col("cityid").alias("employee_city_id"),
        F.col("cityname").alias("employee_city_name"),
        F.col("countryid").alias("employee_country_id"),
        F.col("countrycode").alias("employee_country_code"),
        F.col("countryname").alias("employee_country_name"),
        F.col("hiredate").alias("employee_hire_date"),
    )


PRODUCT_TIE_BREAK = ["productname", "price", "categoryid", "class", "resistant", "isallergic", "vitalitydays"]


def typed_products(src: Sources) -> DataFrame:
    """Product rows passing the domain rules, typed, NULL ids removed."""
    raw = passing(src.products, "products")
    return conform(raw, "products").where(F.col("productid").isNotNull())


def latest_products(src: Sources) -> DataFrame:
    """One product row per (batch, id): latest modifydate, NULL counting as latest."""
    return latest_per_key(typed_products(src), ["batchid", "productid"], "modifydate", PRODUCT_TIE_BREAK)


def prepared_products(src: Sources) -> DataFrame:
    """Product rows as the type 1 load sees them, one per (batch, id), under dimension names."""
    chosen = product_category_lookup(latest_products(src), src.categories)
    return chosen.select(
        F.col("batchid"),
        F.col("productid").alias("product_id"),
        F.col("productname").alias("product_name"),
        F.col("price").alias("product_price"),
        F.col("categoryid").alias("category_id"),
        F.col("categoryname").alias("category_name"),
        F.col("modifydate").alias("modify_datetime"),
    )


def typed_sales(src: Sources) -> DataFrame:
    """Sale rows passing the domain rules (non-NULL id among them), typed."""
    return conform(passing(src.sales, "sales"), "sales")


SALE_ORDER = [
    "salespersonid", "customerid", "productid", "quantity", "discount", "totalprice", "salesdate",
    "transactionnumber",
]
