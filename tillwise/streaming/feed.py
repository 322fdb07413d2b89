"""Reading the invoice line feed as a stream and running a job until the feed is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.tables import INVOICE_LINES_SCHEMA


def read_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw invoice lines, oldest files first."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, then surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
