"""Feeds, staging tables, typing rules and domain rules of the retail mart."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import parsing as P
from martforge.operators.checks import Rule

# Feed name in file names -> (staging table, delimiter).  The employee feed is
# spelled 'employes' in file names.
FEEDS = {
    "categories": ("categories", "|"),
    "cities": ("cities", ";"),
    "countries": ("countries", ";"),
    "customers": ("customers", ";"),
    "employes": ("employee", ";"),
    "products": ("products", ";"),
    "sales": ("sales", ";"),
}

# Staging table -> stored table name of the staged feed rows.
STAGED_TABLES = {
    "sales": "stg_sales",
    "customers": "stg_customers",
    "products": "stg_products",
    "employee": "stg_employees",
    "cities": "stg_cities",
    "countries": "stg_countries",
    "categories": "stg_categories",
}

# Column layout of each feed's header, lower-cased, in file order.
LAYOUTS = {
    "categories": ["categoryid", "categoryname"],
    "cities": ["cityid", "cityname", "zipcode", "countryid"],
    "countries": ["countryid", "countryname", "countrycode"],
    "customers": ["customerid", "firstname", "middleinitial", "lastname", "cityid", "address"],
    "employes": ["employeeid", "firstname", "middleinitial", "lastname", "birthdate", "gender", "cityid", "hiredate"],
    "products": ["productid", "productname", "price", "categoryid", "class", "modifydate", "resistant", "isallergic", "vitalitydays"],
    "sales": ["salesid", "salespersonid", "customerid", "productid", "quantity", "discount", "totalprice", "salesdate", "transactionnumber"],
}

# Typing rules per staging table: column -> expression building the typed value.
def _as_id(c: str):
    return F.col(c).cast("string").try_cast("bigint")


def _as_int(c: str):
    return F.col(c).cast("string").try_cast("int")


def _as_text(c: str):
    return F.col(c).cast("string")


TYPING = {
    "sales": {
        "salesid": _as_id, "salespersonid": _as_id, "customerid": _as_id, "productid": _as_id,
        "quantity": _as_int,
        "discount": P.default_discount,
        "totalprice": P.clean_price,
        "salesdate": P.parse_compact_date,
        "transactionnumber": _as_text,
    },
    "customers": {
        "customerid": _as_id, "firstname": _as_text, "middleinitial": _as_text, "lastname": _as_text,
        "cityid": _as_id, "address": _as_text,
    },
    "products": {
        "productid": _as_id, "productname": _as_text, "price": P.clean_price, "categoryid": _as_id,
        "class": _as_text, "modifydate": P.parse_timestamp, "resistant": _as_text,
        "isallergic": P.parse_flag, "vitalitydays": _as_text,
    },
    "employee": {
        "employeeid": _as_id, "firstname": _as_text, "middleinitial": _as_text, "lastname": _as_text,
        "birthdate": P.date_part, "gender": _as_text, "cityid": _as_id, "hiredate": P.parse_timestamp,
    },
    "cities": {"cityid": _as_id, "cityname": _as_text, "zipcode": _as_text, "countryid": _as_id},
    "countries": {"countryid": _as_id, "countryname": _as_text, "countrycode": _as_text},
    "categories": {"categoryid": _as_id, "categoryname": _as_text},
}


def _discount_value(c):
    return P.to_decimal(c, 6, 2)


def _rules() -> dict[str, list[Rule]]:
    def nn(t: str, c: str) -> Rule:
        return Rule(t, c, "not_null")

    def ml(t: str, c: str, n: int) -> Rule:
        return Rule(t, c, "max_length", n)

    return {
        "sales": [
            nn("sales", "salesid"),
            ml("sales", "transactionnumber", 255),
            Rule("sales", "discount", "fits", parse=_discount_value),
        ],
        "customers": [
            nn("customers", "customerid"),
            ml("customers", "firstname", 100),
            ml("customers", "lastname", 100),
            ml("customers", "middleinitial", 5),
        ],
        "employee": [
            nn("employee", "employeeid"),
            ml("employee", "firstname", 100),
            ml("employee", "lastname", 100),
            ml("employee", "middleinitial", 5),
            ml("employee", "gender", 3),
        ],
        "products": [
            nn("products", "productid"),
            ml("products", "productname", 50),
            ml("products", "class", 25),
            ml("products", "resistant", 25),
            ml("products", "vitalitydays", 10),
        ],
        "categories": [nn("categories", "categoryid"), ml("categories", "categoryname", 255)],
        "cities": [nn("cities", "cityid"), ml("cities", "cityname", 100), ml("cities", "zipcode", 10)],
        "countries": [
            nn("countries", "countryid"),
            ml("countries", "countryname", 100),
            ml("countries", "countrycode", 5),
        ],
    }


# Domain rules per staging table: not-null business keys, declared text widths,
# and a discount that must fit decimal(6,2).  They apply to the raw staged text.
DOMAIN_RULES = _rules()


def conform(df: DataFrame, table: str, keep_batch: bool = True) -> DataFrame:
    """Coerce raw staged rows of ``table`` to the staging types.

    Text stays verbatim, ids become integers, decimals round halves away
    from zero; unparseable values become NULL.
    """
    typing = TYPING[table]
    types = dict(df.dtypes)
    cols = []
    for c, fn in typing.items():
        if fn is _as_id and types.get(c) in ("bigint", "int", "smallint", "tinyint"):
            cols.append(F.col(c).cast("bigint").alias(c))
        elif fn is _as_int and types.get(c) in ("int", "smallint", "tinyint"):
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(fn(c).alias(c))
    if keep_batch:
        cols.append(F.col("batchid").cast("date").alias("batchid"))
    return df.select(*cols)


def as_staged(df: DataFrame, table: str) -> DataFrame:
    """Text columns of a parsed feed as its stored rows hold them: ids and
    quantities as integers (NULL if not one), everything else as the raw text."""
    whole = {_as_id, _as_int}
    return df.select(*[(fn(c) if fn in whole else _as_text(c)).alias(c) for c, fn in TYPING[table].items()], "batchid")


class Sources:
    """The raw staged feed tables, one DataFrame per staging table.

    Tables may be given as functions, which are called when a table is first
    used, so a job only opens the tables it reads.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        found = self._tables[name]
        setattr(self, name, found if isinstance(found, DataFrame) else found())
        return self.__dict__[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def where_batch(self, cond) -> Sources:
        """The same feeds restricted by a condition on ``batchid`` (pushed to the scan)."""
        return Sources(**{t: lambda t=t: self.table(t).where(cond) for t in STAGED_TABLES})


def read_sources(spark: SparkSession, root: str) -> Sources:
    """The seven staged feed tables stored as ``<root>/<stg_name>.parquet``."""
    return Sources(**{t: lambda n=n: spark.read.parquet(f"{root}/{n}.parquet") for t, n in STAGED_TABLES.items()})


def batch_dates(sources: Sources, tables: Iterable[str] = STAGED_TABLES) -> DataFrame:
    """Distinct batch dates present in any of the staged ``tables``."""
    return reduce(DataFrame.unionByName, [sources.table(t).select("batchid") for t in tables]).distinct()


def fingerprint(spark: SparkSession, root: str, tables: Iterable[str] = STAGED_TABLES) -> str:
    """A short digest of the files of the staged ``tables`` (paths, sizes, modification times)
    and of this library's code.

    Used to recognise that a stored result was made from the same inputs by the same code.
    Only file metadata is read, through the Hadoop file system of ``root``.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    import pathlib

    digest = hashlib.sha256()
    package = pathlib.Path(__file__).resolve().parents[1]
    for src_file in sorted(package.rglob("*.py")):
        digest.update(src_file.read_bytes())
    for name in sorted(STAGED_TABLES[t] for t in tables):
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:24]
