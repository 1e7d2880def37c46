"""Members of zip archives as rows.

Archives are rows of (path, content), as ``spark.read.format("binaryFile")``
returns them.  Each archive is opened inside the task that holds it, so
archives are unpacked in parallel; the members come out as rows that later
stages spread over the cluster, whole or, for members of any size, in pieces.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions to Python workers by value, so executors need
# not have the package installed to unpack archives.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive_path string, member_path string, content binary, size bigint"
PIECE_SCHEMA = (
    "archive_path string, member_path string, piece_no int, content binary, header binary, records_before bigint"
)
PIECE_BYTES = 8 << 20

# A record of delimited text up to its line end; quotes that open a field may hold line breaks.
RECORD = r"""(?:(?<![^,;|\t\n])"(?:[^"]++|"")*+(?:"|\Z)|[^"\n]++|")*+"""
RECORDS = re.compile(f"(?:{RECORD}\n)*+".encode())
ONE_RECORD = re.compile(f"{RECORD}(?:\n|\\Z)".encode())


def safe_member(name: str, prefix: str) -> str | None:
    """The member name after ``prefix``, or None for directories, names outside the
    prefix, absolute names and names with a '..' segment."""
    if name.endswith("/") or name.startswith("/") or not name.startswith(prefix):
        return None
    if ".." in name.split("/"):
        return None
    rest = name[len(prefix):]
    return rest or None


def _extract(prefix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One output frame per member, so a task holds one decompressed member at a time.
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        rel = safe_member(info.filename, prefix)
                        if rel is None:
                            continue
                        data = zf.read(info)
                        yield pd.DataFrame(
                            [(path, rel, data, len(data))], columns=["archive_path", "member_path", "content", "size"]
                        )

    return run


def archive_extract(archives: DataFrame, prefix: str = "export/") -> DataFrame:
    """One row per safe file member under ``prefix``: archive_path, member_path
    (name after the prefix), content (uncompressed bytes) and size."""
    return archives.select("path", "content").mapInPandas(_extract(prefix), MEMBER_SCHEMA)


def read_pieces(stream: io.BufferedIOBase, size: int, records: bool) -> Iterator[bytes]:
    """The content of ``stream`` in pieces of about ``size`` bytes; with ``records``, none ends within a record.

    An empty stream gives one empty piece.  A longer record makes its piece longer.
    """
    rest, more = b"", size
    started = False
    while True:
        block = stream.read(more)
        rest += block
        last = len(block) < more
        end = len(rest) if last or not records else RECORDS.match(rest).end()
        if end or last and not started:
            yield rest[:end]
            rest, more, started = rest[end:], size, True
        else:
            more = len(rest) or size
        if last:
            return


def _extract_pieces(prefix: str, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        rel = safe_member(info.filename, prefix)
                        if rel is None:
                            continue
                        delimited, header, before = rel.endswith(".csv"), None, 0
                        with zf.open(info) as stream:
                            for number, piece in enumerate(read_pieces(stream, size, delimited)):
                                filled = 0
                                for record in ONE_RECORD.finditer(piece) if delimited else ():
                                    if record[0].removeprefix(b"\xef\xbb\xbf") not in (b"", b"\n", b"\r\n"):
                                        filled += 1
                                        header = header or record[0]
                                row = (path, rel, number, piece, header, before)
                                yield pd.DataFrame([row], columns=[f.split()[0] for f in PIECE_SCHEMA.split(", ")])
                                before += filled

    return run


def archive_pieces(archives: DataFrame, prefix: str = "export/", size: int = PIECE_BYTES) -> DataFrame:
    """The members that :func:`archive_extract` gives, each in pieces of about ``size`` bytes.

    Joined in the order of ``piece_no``, the pieces give the member.  Those of
    a CSV member hold whole records, repeat its first one as ``header`` and
    count the non-empty records before them, so that each can be parsed alone.
    A task holds one piece at a time, whatever the size of the member.
    """
    return archives.select("path", "content").mapInPandas(_extract_pieces(prefix, size), PIECE_SCHEMA)
