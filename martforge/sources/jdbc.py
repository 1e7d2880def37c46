"""Writing staged or mart rows into a relational database table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per INSERT batch sent to the database.
BATCH_ROWS = 1000


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_rows: int = BATCH_ROWS, mode: str = "append") -> None:
    """Append ``df`` to ``table`` over JDBC in multi-row batches of ``batch_rows``.

    Each task writes its partition over its own connection, so the write is
    parallel; repartition ``df`` first to bound the number of connections.
    """
    df.write.option("batchsize", str(batch_rows)).jdbc(url, table, mode=mode, properties=properties or {})
