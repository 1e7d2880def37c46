import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from martforge.plans.facts import FACT_SCHEMA
from martforge.sources import delimited
from martforge.sources.archives import archive_extract, safe_member
from martforge.sources.delimited import csv_scan, header_layout_check
from martforge.sources.landing import batch_manifest, feed_routing, next_batch, staging_refresh


def test_safe_member():
    assert safe_member("export/20240102/a.csv", "export/") == "20240102/a.csv"
    for bad in ["export/20240102/", "export/../../etc/x.csv", "/export/a.csv", "notes/readme.txt"]:
        assert safe_member(bad, "export/") is None


def test_archive_members_and_csv(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("export/20240102/", b"")
        # Invented feed rows for the test: BOM, CRLF, quoted delimiter and quotes, empty field, no final newline.
        zf.writestr("export/20240102/20240102.customers.csv",
                    "﻿CustomerID;FirstName;Address\r\n1;Ann;\"1 Main; Unit \"\"2\"\"\"\r\n2;;Elm".encode())
        zf.writestr("export/20240102/20240102.sales.csv", "SalesPersonID;SalesID\n7;1\n".encode())
        zf.writestr("export/../evil.csv", b"x")
    archives = spark.createDataFrame([("/a.zip", bytearray(buf.getvalue()))], "path string, content binary")
    members = archive_extract(archives, "export/")
    assert sorted(r["member_path"] for r in members.collect()) == [
        "20240102/20240102.customers.csv", "20240102/20240102.sales.csv"]
    recs = {(r["member_path"], r["record_no"]): r["fields"] for r in csv_scan(members).collect()}
    assert recs[("20240102/20240102.customers.csv", 1)] == {"customerid": "1", "firstname": "Ann", "address": '1 Main; Unit "2"'}
    assert recs[("20240102/20240102.customers.csv", 2)] == {"customerid": "2", "firstname": None, "address": "Elm"}
    assert recs[("20240102/20240102.sales.csv", 1)] == {"salespersonid": "7", "salesid": "1"}
    flagged = {r["member_path"] for r in header_layout_check(members).collect()}
    assert flagged == {"20240102/20240102.customers.csv", "20240102/20240102.sales.csv"}


def test_manifest_routing_and_next_batch(spark):
    paths = [
        "/in/20240102/20240102.sales.csv", "/in/20240102/retry/20240102.sales.csv", "/in/20240102/20240101.sales.csv",
        "/in/20240102/20240102.sales.CSV", "/in/20240102/20240102.sales.csv.bak", "/in/20240102/_SUCCESS",
        "/in/20240103/20240103.returns.csv", "/in/20240103/20240103.employes.csv", "/in/2024-02-30/x.csv",
        "/in/20240230/20240230.sales.csv", "/in/latest/latest.sales.csv",
    ]
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    manifest = batch_manifest(listing, "/in")
    got = sorted((r["path"], r["feed"]) for r in manifest.collect())
    assert got == [("/in/20240102/20240102.sales.csv", "sales"), ("/in/20240102/retry/20240102.sales.csv", "sales"),
                   ("/in/20240103/20240103.employes.csv", "employes"), ("/in/20240103/20240103.returns.csv", "returns")]
    routed = feed_routing(manifest)
    assert sorted(r["table_name"] for r in routed.collect()) == ["employee", "sales", "sales"]
    assert next_batch(manifest, dt.date(2024, 1, 2)) == dt.date(2024, 1, 3)
    held = {(r["batch_date"], r["table_name"]): r["held_batch"]
            for r in staging_refresh(routed, ["sales", "employee"]).collect()}
    assert held[(dt.date(2024, 1, 3), "sales")] == dt.date(2024, 1, 2)
    assert held[(dt.date(2024, 1, 2), "employee")] is None


def test_files_round_trip(spark, scratch):
    import os

    from martforge.plans.bootstrap import bootstrap_mart
    from martforge.sources.delimited import read_feed_files
    from martforge.sources.landing import landing_listing

    # An invented landing folder: BOM, CamelCase header, quoted fields, 'NA' code, zip with leading zero.
    os.makedirs(f"{scratch}/in/20240102/retry")
    with open(f"{scratch}/in/20240102/20240102.cities.csv", "wb") as fh:
        fh.write("﻿CityID;CityName;Zipcode;CountryID\r\n1;\"A;B\";00123;7\r\n2;NA;;".encode())
    with open(f"{scratch}/in/20240102/retry/20240102.sales.csv", "wb") as fh:
        fh.write(b"SalesPersonID;SalesID\n1;2\n")
    listing = landing_listing(spark, f"{scratch}/in")
    # The listing holds fully qualified paths, so the root is given the same way.
    manifest = batch_manifest(listing, f"file:{scratch}/in")
    assert sorted(r["feed"] for r in manifest.collect()) == ["cities", "sales"]
    rows = read_feed_files(spark, [f"{scratch}/in/20240102/20240102.cities.csv"], ";",
                           ["cityid", "cityname", "zipcode", "countryid"]).collect()
    assert [tuple(r) for r in rows] == [("1", "A;B", "00123", "7"), ("2", "NA", None, None)]
    made = bootstrap_mart(spark, f"{scratch}/stg", f"{scratch}/mart")
    assert len(made) == 11
    assert bootstrap_mart(spark, f"{scratch}/stg", f"{scratch}/mart") == []
    assert spark.read.parquet(f"{scratch}/mart/fact_sales").columns[0] == "sk_date"


def test_stage_files_replaces_only_touched_tables(spark, scratch):
    import os

    from martforge.sources.staging import stage_files

    # Invented feed files for two batches; the second carries no cities file.
    for day, body in [("20240102", "CityID;CityName;Zipcode;CountryID\n1;Alpha;00123;7\n"),
                      ("20240103", None)]:
        os.makedirs(f"{scratch}/in/{day}")
        if body:
            with open(f"{scratch}/in/{day}/{day}.cities.csv", "w") as fh:
                fh.write(body)
        with open(f"{scratch}/in/{day}/{day}.sales.csv", "w") as fh:
            fh.write(f"SalesID;SalesPersonID;CustomerID;ProductID;Quantity;Discount;TotalPrice;SalesDate;TransactionNumber\n"
                     f"1;2;3;4;5;;1,000.00;{day};T\n")
    listing = spark.createDataFrame([(f"{scratch}/in/{d}/{f}",) for d in ("20240102", "20240103")
                                     for f in os.listdir(f"{scratch}/in/{d}")], "path string")
    routed = feed_routing(batch_manifest(listing, f"{scratch}/in"))
    assert stage_files(spark, routed, dt.date(2024, 1, 2), f"{scratch}/stg") == ["cities", "sales"]
    assert stage_files(spark, routed, dt.date(2024, 1, 3), f"{scratch}/stg") == ["sales"]
    cities = spark.read.parquet(f"{scratch}/stg/cities").collect()
    sales = spark.read.parquet(f"{scratch}/stg/sales").collect()
    assert [(r["zipcode"], r["batchid"]) for r in cities] == [("00123", dt.date(2024, 1, 2))]
    assert [(str(r["totalprice"]), r["salesdate"], r["batchid"]) for r in sales] == [
        ("1000.00", dt.date(2024, 1, 3), dt.date(2024, 1, 3))]


def test_csv_scan_matches_python_parser_on_archives(spark):
    import csv
    import os

    import pyarrow.parquet as pq

    from martforge.plans.retail import FEEDS
    from tests.oracle import data_dir

    root = data_dir("sf0.001")
    table = pq.read_table(os.path.join(root, "landing_archives.parquet")).to_pylist()
    want = {}
    for arc in table:
        with zipfile.ZipFile(io.BytesIO(arc["content"])) as zf:
            for name in zf.namelist():
                rel = safe_member(name, "export/")
                if rel is None or not rel.endswith(".csv"):
                    continue
                feed = rel.split("/")[-1].split(".")[1] if rel.count(".") >= 2 else None
                if feed not in FEEDS:
                    continue
                text = zf.read(name).decode("utf-8").removeprefix("﻿")
                lines = [ln for ln in text.replace("\r\n", "\n").split("\n") if ln != ""]
                rows = list(csv.reader(lines, delimiter=FEEDS[feed][1], quotechar='"', doublequote=True))
                header = [h.lower() for h in rows[0]]
                for i, row in enumerate(rows[1:], start=1):
                    want[(arc["path"], rel, i)] = {h: (v if v != "" else None) for h, v in zip(header, row)}
    members = archive_extract(spark.read.parquet(os.path.join(root, "landing_archives.parquet")), "export/")
    got = {(r["archive_path"], r["member_path"], r["record_no"]): r["fields"] for r in csv_scan(members).collect()}
    assert got == want


def test_staging_area_feeds_the_loader(spark, scratch):
    import os

    from martforge.plans import loader
    from martforge.sources.staging import read_staging, stage_files

    # Invented two-batch landing folder; the second batch re-sends the sale and adds one.
    for day, sales in [("20240102", ["1;7;3;4;2;0.1;1;20240102;T"]),
                       ("20240103", ["1;7;3;4;9;0.1;1;20240103;T", "2;7;3;4;1;;1;20240103;U"])]:
        os.makedirs(f"{scratch}/in/{day}")
        with open(f"{scratch}/in/{day}/{day}.sales.csv", "w") as fh:
            fh.write("SalesID;SalesPersonID;CustomerID;ProductID;Quantity;Discount;TotalPrice;SalesDate;"
                     "TransactionNumber\n" + "\n".join(sales))
        with open(f"{scratch}/in/{day}/{day}.products.csv", "w") as fh:
            fh.write("ProductID;ProductName;Price;CategoryID;Class;ModifyDate;Resistant;IsAllergic;VitalityDays\n"
                     "4;Tea;10.00;1;A;2024-01-01 00:00:00;x;True;5\n")
    listing = spark.createDataFrame([(f"{scratch}/in/{d}/{f}",) for d in ("20240102", "20240103")
                                     for f in os.listdir(f"{scratch}/in/{d}")], "path string")
    routed = feed_routing(batch_manifest(listing, f"{scratch}/in"))
    mart = f"{scratch}/mart"
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
        assert next_batch(routed, loader.watermark(spark, mart)) == day
        stage_files(spark, routed, day, f"{scratch}/stg")
        loader.load_next_batch(spark, read_staging(spark, f"{scratch}/stg"), mart)
    facts = {r["sales_id"]: r for r in loader.read_loaded(spark, mart)["fact_sales"].collect()}
    assert set(facts) == {1, 2}
    assert str(facts[1]["total_price"]) == "18.00" and facts[1]["insert_date"] == dt.date(2024, 1, 2)
    assert str(facts[2]["total_price"]) == "10.00"


def _members(spark, files):
    """Archive members from (member path, text) pairs made up for the test."""
    rows = [("a.zip", path, text.encode()) for path, text in files]
    return spark.createDataFrame(rows, "archive_path string, member_path string, content binary")


def test_lines_keep_every_field_in_its_place(spark):
    wide = ";".join(f"c{i}" for i in range(70)) + "\n" + ";".join(str(i) for i in range(70))
    gap = 'CityID;;Zipcode;CountryID\r\n1;Alpha;"";\r\n2;"a;""b""";00123;7'
    members = _members(spark, [("20240102/20240102.sales.csv", wide), ("20240102/20240102.cities.csv", gap)])
    rows = {(r.member_path[18:-4], r.record_no): r.fields for r in delimited.csv_scan(members).collect()}
    assert rows["sales", 1] == {f"c{i}": str(i) for i in range(70)}
    assert rows["cities", 1] == {"cityid": "1", "zipcode": "", "countryid": None}
    assert rows["cities", 2] == {"cityid": "2", "zipcode": "00123", "countryid": "7"}
    found = {r.feed: r.found for r in delimited.header_layout_check(members).collect()}
    assert found["cities"] == "cityid,,zipcode,countryid"


def test_mart_from_parsed_files_equals_mart_from_staged_rows(spark, scratch):
    from martforge.plans import loader
    from martforge.plans.retail import FEEDS, LAYOUTS
    from martforge.sources import staging

    # Made-up files: the second sale's discount is not a number, so it is rejected and reported.
    head = ";".join(LAYOUTS["sales"])
    members = _members(spark, [
        ("20240102/20240102.sales.csv", head + "\n1;7;10;100;3;0.10;1;20240102;T1\n2;7;10;100;3;abc;1;20240102;T1"),
        ("20240102/20240102.products.csv", "ProductID;Price\n100;\"1,000.50\""),
    ])
    records = delimited.csv_scan(members).withColumn("batchid", F.lit("2024-01-02").cast("date"))
    loader.load_pending_batches(spark, staging.sources_from_records(records, FEEDS), f"{scratch}/mart")
    (fact,) = loader.read_loaded(spark, f"{scratch}/mart")["fact_sales"].collect()
    assert (fact.sales_id, fact.sk_date, str(fact.total_price)) == (1, 8768, "2701.35")
    report = spark.read.parquet(f"{scratch}/mart/domain_report").where("violations > 0").collect()
    assert [(r.table_name, r.column_name, r.checked, r.violations) for r in report] == [("sales", "discount", 2, 1)]


def test_a_batch_without_sales_is_logged_and_leftovers_vanish(spark, scratch):
    from martforge.plans import loader
    from martforge.plans.retail import FEEDS
    from martforge.sources import staging

    members = _members(spark, [("20240102/20240102.products.csv", "ProductID;Price\n100;5")])
    records = delimited.csv_scan(members).withColumn("batchid", F.lit("2024-01-02").cast("date"))
    # Facts that a stopped load left behind for the same batch.
    left = spark.createDataFrame([], FACT_SCHEMA).drop("insert_date")
    left = left.unionByName(spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in left.dtypes]))
    left.write.parquet(f"{scratch}/mart/fact_sales/insert_date=2024-01-02")
    batches = loader.load_pending_batches(spark, staging.sources_from_records(records, FEEDS), f"{scratch}/mart")
    assert len(batches) == 1 and loader.watermark(spark, f"{scratch}/mart") == batches[0]
    assert loader.read_loaded(spark, f"{scratch}/mart")["fact_sales"].count() == 0
    assert loader.load_pending_batches(spark, staging.sources_from_records(records, FEEDS), f"{scratch}/mart") == []


def test_staged_sales_are_bound_by_name_and_missing_discounts_are_zero(spark, scratch):
    from decimal import Decimal

    from martforge.sources import staging

    # Made-up sales files: one swaps its columns and lacks the discount, one leaves it empty.
    members = _members(spark, [
        ("20240102/20240102.sales.csv", "SalesPersonID;SalesID;SalesDate\n7;1;20240102"),
        ("20240103/20240103.sales.csv", "SalesID;Discount;TotalPrice;SalesDate\n2;;1,234.50;20240230\n2;0.125;x;20240103"),
    ])
    records = delimited.csv_scan(members).withColumn("batchid", F.lit("2024-01-03").cast("date"))
    staging.staging_append(records.where("fields['salesid'] = '1'"), f"{scratch}/sales")
    rows = staging.staging_append(records.where("fields['salesid'] = '2'"), f"{scratch}/sales").collect()
    got = sorted((r.salesid, r.salespersonid, r.discount, r.totalprice, r.salesdate) for r in rows if r.discount != Decimal("0.13"))
    assert got == [
        (1, 7, Decimal("0.00"), None, dt.date(2024, 1, 2)), (2, None, Decimal("0.00"), Decimal("1234.50"), None),
    ]
    assert len(rows) == 3


def test_headers_and_batch_dates_of_members(spark):
    members = _members(spark, [
        ("20240102/20240102.sales.csv", "﻿SalesID;\"Total;Price\";;CUSTOMERID\r\n1;2;3;4"),
        ("20240230/20240230.cities.csv", "CityID\n1"), ("20240103/20240103.categories.csv", "CategoryID|CategoryName\n1|a"),
    ])
    names = {r.feed: r.columns for r in delimited.normalize_headers(members).collect()}
    assert names == {
        "sales": ["salesid", "total;price", "", "customerid"], "cities": ["cityid"],
        "categories": ["categoryid", "categoryname"],
    }
    stamped = delimited.stamp_batch(delimited.csv_scan(members)).collect()
    dates = {r.member_path[:8]: (r.record_no, r.batchid) for r in stamped}
    assert dates == {
        "20240102": (1, dt.date(2024, 1, 2)), "20240230": (1, None), "20240103": (1, dt.date(2024, 1, 3)),
    }
