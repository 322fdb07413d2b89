"""CSV input and output for exported tills, model inputs and submissions.

Spreadsheets and exports write missing values as words (``NA``, ``NaN``, an
empty field) and whole-number ids with a decimal point (``17850.0``).  The
readers turn such words into NULL and read ids through double, so a column of
ids stays numeric instead of falling back to text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words read as a missing value, besides the empty field.
NULL_WORDS = ["NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan", "<NA>"]


def read_csv(
    spark: SparkSession,
    path: str,
    id_columns: Sequence[str] = (),
    null_words: Sequence[str] = NULL_WORDS,
) -> DataFrame:
    """A header CSV with inferred column types; null words become NULL first.

    Reading happens in two passes: text first (so a null word cannot force a
    numeric column to text), then each column is cast to the narrowest of
    long, double or text that all its non-blank values fit.  Blanks are NULL in numeric columns and
    stay as they are in text.  ``id_columns`` are read through double into long (``17850.0`` -> 17850).
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(c).isin(*null_words), None).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )
    checks = []
    for c in raw.columns:
        present = F.trim(c) != ""
        checks.append(F.min(F.when(present, F.col(c).try_cast("long").isNotNull())).alias(f"{c}__long"))
        checks.append(F.min(F.when(present, F.col(c).try_cast("double").isNotNull())).alias(f"{c}__double"))
    fits = cleaned.agg(*checks).first()
    out = []
    for c in raw.columns:
        if c in id_columns:
            out.append(F.col(c).try_cast("double").cast("long").alias(c))
        elif fits[f"{c}__long"] is not False and fits[f"{c}__long"] is not None:
            out.append(F.col(c).try_cast("long").alias(c))
        elif fits[f"{c}__double"] is not False and fits[f"{c}__double"] is not None:
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return cleaned.select(*out)


def read_csv_typed(spark: SparkSession, path: str, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """A header CSV read by position as text with the given column names; ``numeric`` columns cast to double.

    Rows with the wrong number of fields and malformed numbers fail the read; null words and blanks are NULL.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(path)
    number = lambda c: F.when(F.col(c).isin(*NULL_WORDS) | (F.trim(c) == ""), None).otherwise(F.col(c)).cast("double")
    return raw.select(*[number(c).alias(c) if c in numeric else F.col(c) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with a header line and no index column, quoting as needed."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
