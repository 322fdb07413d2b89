"""Batch-by-batch merge of invoice lines into a curated table, by load day.

Each calendar day (UTC) of ``loaded_at`` is one batch.  A row is inserted
unless an equal row (all nine columns, NULLs equal) is already curated.  Two
equal rows share ``loaded_at`` and so the same load day; the curated table is
therefore partitioned by that day (``first_batch``), and merging a batch
replaces exactly its own partition, reading no other day.

Commit protocol: the partitions of a commit are written with dynamic partition
overwrite (staged, then moved into place when the job commits), and only after
that a marker under ``_batches`` lists each of its days with the row count and
an order-free hash of the source rows it was made from.  A restart skips days
whose source rows are unchanged.  A day that gained or changed lines is merged
again with what is curated, and one that isn't listed is rewritten, so a stop at any point
loses and repeats nothing.

``merge_files`` also remembers which files it has merged, by path, size and time of change, and reads only
the others.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_day
from tillwise.operators.frames import equal_rows_together
from tillwise.operators.retail import LINE_COLUMNS
from tillwise.session import list_names, path_exists, read_small_text, write_marker
from tillwise.sources.tables import SCHEMAS


CURATED_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date string, "
    "price double, customer_id bigint, country string, loaded_at timestamp, first_batch date"
)


def committed_batches(spark: SparkSession, target: str) -> dict[str, str]:
    """Each committed load day with the state of its source rows; later markers replace earlier ones."""
    days: dict[str, str] = {}
    for name in list_names(spark, f"{target}/_batches"):
        if name.endswith(".commit"):
            for line in read_small_text(spark, f"{target}/_batches/{name}").splitlines():
                day, _, state = line.partition(" ")
                days[day] = state
    return days


def source_states(batched: DataFrame) -> dict:
    """Row count and order-free hash of each load day's source rows."""
    digest = F.sum(F.xxhash64(*LINE_COLUMNS).cast("decimal(38,0)"))
    states = batched.groupBy("first_batch").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))
    return {r["first_batch"]: f"{r['rows']} {r['digest']}" for r in states.where("first_batch is not null").collect()}


def merge_batches(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    days: Sequence | None = None,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Merge the new or changed load-day batches of ``lines`` into ``target``; returns the curated table.

    ``days`` limits the run to those batches (default: every day present).
    ``days_per_commit`` bounds how many batches one job writes; by default all
    pending batches go in one job.  Repeats are removed first; then rows are
    dealt out by day, large days over several tasks and small ones together.
    """
    batched = lines.select(*LINE_COLUMNS, utc_day(F.col("loaded_at")).alias("first_batch"))
    states = source_states(batched)
    done = committed_batches(spark, target)
    wanted = None if days is None else {str(d) for d in days}
    pending = [d for d in sorted(states) if done.get(str(d)) != states[d] and (wanted is None or str(d) in wanted)]
    step = days_per_commit or max(len(pending), 1)
    for start in range(0, len(pending), step):
        chunk = pending[start : start + step]
        rows = batched.where(F.col("first_batch").isin(chunk))
        if any(str(d) in done for d in chunk):
            rows = rows.unionByName(curated_table(spark, target).where(F.col("first_batch").isin(chunk)))
        (
            equal_rows_together(rows, sum(int(states[d].split()[0]) for d in chunk))
            .dropDuplicates()
            .hint("rebalance", "first_batch")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("first_batch")
            .parquet(f"{target}/table")
        )
        number = len(list_names(spark, f"{target}/_batches"))
        text = "\n".join(f"{d} {states[d]}" for d in chunk)
        write_marker(spark, f"{target}/_batches/{number:09d}.commit", text)
    return curated_table(spark, target)


FILE_SCHEMA = "path string, length long, modificationTime timestamp"


def merge_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the Parquet files under ``source`` that are new or changed since the last merge into ``target``.

    Files are told apart without opening them.  They are listed as merged only after their rows are
    committed; a stop before that merges them again, which changes nothing.  Rows that left a changed
    file stay curated.  Returns the curated table.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    files = listed.load(source).select("path", "length", "modificationTime")
    if path_exists(spark, f"{target}/_files"):
        files = files.join(spark.read.schema(FILE_SCHEMA).parquet(f"{target}/_files"), files.columns, "left_anti")
    fresh = files.collect()
    if fresh:
        # Spark takes these characters in a path for a pattern.
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", f["path"]) for f in fresh]
        merge_batches(spark, spark.read.schema(SCHEMAS["invoice_lines"]).parquet(*paths), target)
        spark.createDataFrame(fresh, FILE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_files")
    return curated_table(spark, target)


def curated_table(spark: SparkSession, target: str) -> DataFrame:
    """The curated rows of committed batches, nine columns plus ``first_batch``."""
    if not path_exists(spark, f"{target}/table"):
        return spark.createDataFrame([], CURATED_SCHEMA)
    table = spark.read.schema(CURATED_SCHEMA).parquet(f"{target}/table")
    done = list(committed_batches(spark, target))
    return table.where(F.col("first_batch").cast("string").isin(done)).select(*LINE_COLUMNS, "first_batch")
