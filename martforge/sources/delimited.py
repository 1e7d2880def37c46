"""Parsing delimited members (CSV text held in a binary column) into records.

The text is decoded, split into records and exploded in the JVM; one regular
expression takes each record apart, so no Python runs per row and records may
have any number of fields.  Line breaks inside quotes belong to their field.
Members come whole or in pieces (:func:`martforge.sources.archives.archive_pieces`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.plans.retail import FEEDS, LAYOUTS
from martforge.sources.archives import RECORD

Feeds = dict[str, tuple[str, str]]


def _parse_line(line: Column, delimiter: Column, feeds: Feeds) -> Column:
    """The fields of one line: quotes removed, '""' inside them one quote, an empty unquoted field NULL."""
    fields = F.lit(None).cast("array<string>")
    for sep in sorted({s for _, s in feeds.values()}):
        # Every field follows a delimiter once one is put in front of the line.
        one = re.escape(sep) + r'("(?:[^"]++|"")*+"|[^' + re.escape(sep) + r"]*+)"
        found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(one), F.lit(1))
        fields = F.when(delimiter == sep, found).otherwise(fields)
    quoted = lambda x: (F.length(x) > 1) & x.startswith('"') & x.endswith('"')
    inner = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda x: F.when(quoted(x), inner(x)).when(x != "", x))


def csv_members(members: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Members that are CSV files of known feeds: adds feed (second '.'-token of the file name) and delimiter."""
    name = F.substring_index(F.col("member_path"), "/", -1)
    known = members.sparkSession.createDataFrame(
        [(f, sep) for f, (_, sep) in feeds.items()], "feed string, delimiter string"
    )
    return (
        members.where(F.col("member_path").endswith(".csv"))
        .withColumn("feed", F.split_part(name, F.lit("."), F.lit(2)))
        .join(F.broadcast(known), "feed", "inner")
    )


def _split_records(content: Column) -> Column:
    """Non-empty records of a member: UTF-8 text, byte-order mark dropped, CRLF or LF ends outside quotes."""
    text = F.regexp_replace(content.cast("string"), "^\ufeff", "")
    one = RECORD.replace("\\Z", "\\z") + "(?:\n|\\z)"
    found = F.regexp_extract_all(text, F.lit(one), F.lit(0))
    return F.filter(F.transform(found, lambda x: F.regexp_replace(x, "\r?\n\\z", "")), lambda x: x != "")


def _with_records(members: DataFrame, feeds: Feeds) -> DataFrame:
    """CSV members or their pieces with ``_records``, ``columns`` (header names) and the count of records before."""
    pieces = "records_before" in members.columns
    found = csv_members(members, feeds)
    records = found.withColumn("_records", _split_records(F.col("content")))
    header = F.get(_split_records(F.col("header")) if pieces else F.col("_records"), F.lit(0))
    return records.select(
        "archive_path", "member_path", "feed", "delimiter", "_records",
        (F.col("records_before") if pieces else F.lit(0)).alias("_before"),
        _header_names(header, F.col("delimiter"), feeds).alias("columns"),
    )


def _header_names(line: Column, delimiter: Column, feeds: Feeds) -> Column:
    return F.transform(_parse_line(line, delimiter, feeds), lambda x: F.lower(F.coalesce(x, F.lit(""))))


def normalize_headers(members: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Each CSV member's header names, lower-cased, in file order; a missing name is an empty text."""
    return _with_records(members, feeds).where("_before = 0 and size(_records) > 0").select(
        "archive_path", "member_path", "feed", "delimiter", "columns"
    )


def csv_scan(members: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """One row per data record: archive_path, member_path, record_no (from 1) and
    fields, a map from lower-cased header name to the field text.

    The header is parsed once per member or piece and carried onto its records
    by the explode itself, so records are never joined back to their header.  Fields
    under an empty header name are left out, and of a repeated name the first
    counts.
    """
    if "piece_no" in members.columns:
        # The pieces of a large member leave the task that unpacked them.
        members = members.where(F.col("member_path").endswith(".csv")).repartition("archive_path", "member_path", "piece_no")
    # The outer form adds no filter on the records, which would parse them before that shuffle as well.
    exploded = _with_records(members, feeds).select(
        "archive_path", "member_path", "delimiter", "columns", "_before", F.posexplode_outer("_records").alias("pos", "record")
    ).where("_before + pos > 0")
    values = exploded.withColumn("values", _parse_line(F.col("record"), F.col("delimiter"), feeds))
    bound = F.filter(
        F.transform("columns", lambda name, i: F.struct(name.alias("name"), F.get(F.col("values"), i).alias("value"), i.alias("i"))),
        lambda x: (x["name"] != "") & (F.array_position("columns", x["name"]) == x["i"] + 1),
    )
    return values.select(
        "archive_path",
        "member_path",
        (F.col("_before") + F.col("pos")).cast("int").alias("record_no"),
        F.map_from_entries(F.transform(bound, lambda x: F.struct(x["name"], x["value"]))).alias("fields"),
    )


def header_layout_check(members: DataFrame) -> DataFrame:
    """CSV members whose lower-cased header differs from their feed's layout."""
    headers = normalize_headers(members)
    layouts = members.sparkSession.createDataFrame(
        [(f, ",".join(cols)) for f, cols in LAYOUTS.items()], "feed string, expected string"
    )
    return (
        headers.join(F.broadcast(layouts), "feed")
        .withColumn("found", F.array_join(F.col("columns"), ","))
        .where(F.col("found") != F.col("expected"))
        .select("archive_path", "member_path", "feed", "expected", "found")
    )


def set_misaligned_aside(pieces: DataFrame, path: str) -> DataFrame:
    """Write the pieces of members with a misaligned header to ``path``; return the other pieces, safe to read by position."""
    flagged = header_layout_check(pieces)
    pieces.join(flagged, ["archive_path", "member_path"]).write.parquet(path)
    aside = pieces.sparkSession.read.parquet(path)
    return pieces.join(aside, ["archive_path", "member_path"], "left_anti")


def stamp_batch(records: DataFrame) -> DataFrame:
    """The batch date of each record, read from its member's 'yyyyMMdd/' folder."""
    folder = F.substring_index(F.col("member_path"), "/", 1)
    return records.select(
        "archive_path", "member_path", "record_no",
        F.when(folder.rlike("^[0-9]{8}$"), F.try_to_date(folder, "yyyyMMdd")).alias("batchid"),
    )


def read_feed_files(spark, paths: list[str], delimiter: str, layout: list[str]):
    """Read delimited feed files straight from storage, all fields as text.

    Files must share ``layout`` (lower-cased header names in file order);
    ``enforceSchema`` is off so a file whose header names or order differ
    fails the read instead of binding columns by position.  The byte-order
    mark is dropped, 'NA' and zip codes with leading zeros stay text, and
    '""' inside quotes is one quote.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in layout])
    return (
        spark.read.option("header", "true").option("sep", delimiter).option("quote", '"')
        .option("escape", '"').option("enforceSchema", "false").option("encoding", "UTF-8")
        .schema(schema).csv(paths)
    )
