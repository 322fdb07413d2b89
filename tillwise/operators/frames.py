"""Row-level table operations: completeness filters, repeats, previews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.splits import consecutive_positions


def all_present(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is NULL."""
    names = list(columns) if columns is not None else df.columns
    return reduce(lambda acc, c: acc & F.col(c).isNotNull(), names[1:], F.col(names[0]).isNotNull())


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``columns`` (default: all).  Repeats are kept.

    Written as IS NOT NULL predicates so Parquet scans receive them as pushed
    filters.  NaN is a value here, not a missing one.
    """
    return df.where(all_present(df, columns))


#: Rows that one task compares with each other; it holds the distinct ones in memory.
COMPARED_ROWS = 500_000


def equal_rows_together(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out so that equal rows share a task and tasks stay small at any size.

    Grouping by all columns needs no further shuffle then.  Spark groups floating-point numbers by a normal form of
    theirs, so these don't decide where a row goes.
    """
    keys = [name for name, kind in df.dtypes if kind not in ("float", "double")]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // COMPARED_ROWS))
    return df.repartition(tasks, *keys) if keys else df


def collapse_repeats(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row, NULLs equal to NULLs, with the number of copies."""
    return equal_rows_together(df, df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def first_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total ``order`` (a top-k: each task keeps n, then one merge)."""
    return df.orderBy(*order).limit(n)


def null_safe_key_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition equating ``columns`` with NULL matching NULL."""
    return reduce(
        lambda acc, c: acc & left[c].eqNullSafe(right[c]),
        columns[1:],
        left[columns[0]].eqNullSafe(right[columns[0]]),
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table without ``columns`` (names may hold spaces or be digits)."""
    return df.drop(*columns)


def split_label(df: DataFrame, label: str, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(features, labels): the label moved out of the feature table, both keyed by ``keys``."""
    features = df.drop(label)
    labels = df.select(*keys, label)
    return features, labels


def split_by_label(df: DataFrame, label: str, positive=1, negative=0) -> DataFrame:
    """Rows whose label is the positive or the negative class; other labels are left out."""
    return df.where(F.col(label).isin(positive, negative))


def preview(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order``; a negative ``n`` keeps all but the last ``-n`` rows.

    Nearly all rows are kept then, so they are numbered by a distributed sort instead of passing one task.
    """
    if n >= 0:
        return df.orderBy(*order).limit(n)
    placed = consecutive_positions(df.withColumn("_all", F.lit(0)), "_all", order, "_place")
    return placed.where(F.col("_place") < df.count() + n).drop("_all", "_place").orderBy(*order)


def distinct_values(df: DataFrame, column: str, order: str | None = None) -> DataFrame:
    """Distinct non-null values; with ``order``, each value's first position, in first-seen order."""
    values = df.where(F.col(column).isNotNull())
    if order is None:
        return values.select(column).distinct()
    first = values.groupBy(column).agg(F.min(order).alias("first_seen"))
    return first.orderBy("first_seen", column)


def combine_first(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``name`` holds the first non-null of ``columns`` (left to right)."""
    return df.withColumn(name, F.coalesce(*[F.col(c) for c in columns]))


def attach_scores(rows: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Left join of a score table on the row id; unscored rows get NULL scores."""
    return rows.join(scores, key, "left")
