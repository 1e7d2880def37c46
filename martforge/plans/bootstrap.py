"""Creating an empty mart: typed, empty staging and mart tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from martforge.plans.facts import FACT_SCHEMA
from martforge.plans.versions import DIMENSIONS

STAGING_SCHEMAS = {
    "sales": "salesid bigint, salespersonid bigint, customerid bigint, productid bigint, quantity int, "
    "discount decimal(6,2), totalprice decimal(18,2), salesdate date, transactionnumber string, batchid date",
    "customers": "customerid bigint, firstname string, middleinitial string, lastname string, cityid bigint, "
    "address string, batchid date",
    "products": "productid bigint, productname string, price decimal(18,2), categoryid bigint, class string, "
    "modifydate timestamp_ntz, resistant string, isallergic boolean, vitalitydays string, batchid date",
    "employee": "employeeid bigint, firstname string, middleinitial string, lastname string, birthdate date, "
    "gender string, cityid bigint, hiredate timestamp_ntz, batchid date",
    "cities": "cityid bigint, cityname string, zipcode string, countryid bigint, batchid date",
    "countries": "countryid bigint, countryname string, countrycode string, batchid date",
    "categories": "categoryid bigint, categoryname string, batchid date",
}


def bootstrap_mart(spark: SparkSession, staging_root: str, mart_root: str, reset: bool = False) -> list[str]:
    """Create the seven staging tables and the mart tables as empty typed tables.

    Existing tables are kept unless ``reset`` is true, in which case they are
    replaced by empty ones.  Returns the tables created or reset.
    """
    made = []
    tables = {f"{staging_root}/{t}": s for t, s in STAGING_SCHEMAS.items()}
    tables.update({f"{mart_root}/{t}/versions": dim.stored.add("batch_date", "date") for t, dim in DIMENSIONS.items()})
    tables[f"{mart_root}/fact_sales"] = FACT_SCHEMA
    for path, schema in tables.items():
        if not reset:
            try:
                spark.read.parquet(path)
                continue
            except AnalysisException:
                pass
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        made.append(path)
    return made
