"""Large archive members in pieces, and records that span lines."""

import csv
import io
import random
import zipfile

import pytest

from martforge.sources.archives import archive_extract, archive_pieces, read_pieces
from martforge.sources.delimited import csv_scan, normalize_headers, set_misaligned_aside

WORDS = ["", "a", "two words", 'say "hi"', "semi;colon", "line\nbreak", 'a\r\n"b"\r\n', '"', "5\" pipe", "é\u2028ß", "\n", ","]


def made_up_archives():
    """Two archives of invented customer files, and what Python's csv module reads from them."""
    draw = random.Random(7)
    archives, want, files = [], {}, {}
    for path in ("/a.zip", "/b.zip"):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
            for day, count in (("20240102", 300), ("20240103", 0), ("20240104", 1)):
                out = io.StringIO()
                write = csv.writer(out, delimiter=";", lineterminator=draw.choice(["\n", "\r\n"]))
                write.writerow(["CustomerID", "First\nName", "Address"])
                for i in range(count):
                    write.writerow([i, draw.choice(WORDS), draw.choice(WORDS) * draw.choice([1, 1, 40])])
                member = f"{day}/{day}.customers.csv"
                files[path, member] = ("\ufeff" + out.getvalue()).encode()
                zf.writestr("export/" + member, files[path, member])
                rows = list(csv.reader(io.StringIO(out.getvalue(), newline=""), delimiter=";"))
                for number, row in enumerate(rows[1:], 1):
                    want[path, member, number] = {k.lower(): v or None for k, v in zip(rows[0], row)}
            for name, content in (("empty.csv", b""), ("20240102/picture.bin", bytes(range(256)) * 9)):
                files[path, name] = content
                zf.writestr("export/" + name, content)
        archives.append((path, bytearray(packed.getvalue())))
    return archives, files, want


@pytest.mark.parametrize("size", [1, 64, 1000, None])
def test_records_that_span_lines_equal_the_csv_module(spark, size):
    archives, files, want = made_up_archives()
    archives = spark.createDataFrame(archives, "path string, content binary")
    members = archive_pieces(archives, size=size) if size else archive_extract(archives)
    got = {(r.archive_path, r.member_path, r.record_no): r.fields for r in csv_scan(members).collect()}
    assert got == want
    headers = normalize_headers(members).collect()
    assert len(headers) == 6 and all(r.columns == ["customerid", "first\nname", "address"] for r in headers)
    if size:
        joined = {}
        for r in sorted(members.collect(), key=lambda r: r.piece_no):
            joined[r.archive_path, r.member_path] = joined.get((r.archive_path, r.member_path), b"") + bytes(r.content)
        assert joined == files


def test_pieces_stay_small():
    text = b'1;"a\nb"\n' * 100_000
    pieces = list(read_pieces(io.BytesIO(text), 10_000, True))
    assert b"".join(pieces) == text and max(map(len, pieces)) < 10_020 and all(p.endswith(b'"\n') for p in pieces)
    assert list(read_pieces(io.BytesIO(b""), 10, True)) == [b""]


def test_misaligned_files_are_set_aside(spark, scratch):
    """Made-up category files: one in the layout of its feed, one with swapped columns."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("export/20240102/20240102.categories.csv", "CategoryID|CategoryName\n1|Bread\n")
        zf.writestr("export/20240103/20240103.categories.csv", "CategoryName|CategoryID\n" + "Bread|1\n" * 9)
    pieces = archive_pieces(spark.createDataFrame([("/a.zip", bytearray(packed.getvalue()))], "path string, content binary"), size=30)
    kept = set_misaligned_aside(pieces, f"{scratch}/aside")
    assert {r.member_path[:8] for r in kept.collect()} == {"20240102"}
    aside = spark.read.parquet(f"{scratch}/aside").orderBy("piece_no").collect()
    assert len(aside) > 1 and {r.found for r in aside} == {"categoryname,categoryid"}
    assert b"".join(bytes(r.content) for r in aside) == b"CategoryName|CategoryID\n" + b"Bread|1\n" * 9
