"""Category encodings fitted on one table and applied to others.

A vocabulary is the sorted distinct non-null values of a column in the fitting
table; a value's code is its 0-based position, and NULL or unseen values get
-1 (or an all-zero one-hot block).  Vocabularies are aggregates of the data;
they reach the driver only after a size check, as literal lookup maps inside
the generated code.  Larger vocabularies are applied by broadcast join instead,
and beyond the broadcast limit by a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest total vocabulary turned into literal maps; larger ones are joined.
LITERAL_VOCABULARY_LIMIT = 20_000
# Largest vocabulary broadcast to every task; larger ones use a shuffle join.
BROADCAST_VOCABULARY_LIMIT = 2_000_000


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to text (numbers become decimal digits) for category handling."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in columns else F.col(c) for c in df.columns])


def vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, position, rows): each column's distinct non-null values in code-point order."""
    long = as_text(df.select(*columns), columns).unpivot([], list(columns), "column", "value")
    counted = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column").orderBy("value")
    return counted.select("column", "value", (F.row_number().over(order) - 1).cast("int").alias("position"), "rows")


@dataclass
class FittedVocabulary:
    """Vocabularies of several columns, held as a (column, value, position) DataFrame."""

    table: DataFrame
    columns: tuple[str, ...]
    sizes: dict[str, int]
    literal: dict[str, list[str]] | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "FittedVocabulary":
        table = vocabularies(df, columns).select("column", "value", "position").cache()
        sizes = {r["column"]: r["n"] for r in table.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        sizes = {c: int(sizes.get(c, 0)) for c in columns}
        literal = None
        if sum(sizes.values()) <= LITERAL_VOCABULARY_LIMIT:
            literal = {c: [] for c in columns}
            for r in table.orderBy("column", "position").collect():
                literal[r["column"]].append(r["value"])
            table.unpersist()
        return cls(table, tuple(columns), sizes, literal)

    def _code_expr(self, column: str) -> Column:
        values = self.literal[column]
        if not values:
            return F.lit(-1)
        lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
        return F.coalesce(F.try_element_at(lookup, F.col(column).cast("string")), F.lit(-1)).cast("int")

    def codes(self, df: DataFrame, suffix: str = "_code") -> DataFrame:
        """Add ``<column><suffix>`` codes (-1 for NULL or unseen) for every fitted column."""
        if self.literal is not None:
            return df.select("*", *[self._code_expr(c).alias(f"{c}{suffix}") for c in self.columns])
        out = df
        for c in self.columns:
            part = self.table.where(F.col("column") == c).select(
                F.col("value").alias(f"_v_{c}"), F.col("position").alias(f"{c}{suffix}")
            )
            if self.sizes[c] <= BROADCAST_VOCABULARY_LIMIT:
                part = F.broadcast(part)
            out = out.join(part, F.col(c).cast("string") == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)).cast("int"))
        return out

    def width(self) -> int:
        return sum(self.sizes.values())

    def one_hot(self, coded: DataFrame, suffix: str = "_code", name: str = "indicators") -> DataFrame:
        """Add an array<double> of indicator blocks, one per column in fitting order."""
        blocks = []
        for c in self.columns:
            size = self.sizes[c]
            if size == 0:
                continue
            blocks.append(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), _indicator(F.col(f"{c}{suffix}"))))
        value = F.concat(*blocks) if blocks else F.array().cast("array<double>")
        return coded.withColumn(name, value)


def _indicator(code: Column):
    """Lambda for ``transform``: 1.0 at the slot equal to ``code``, else 0.0."""
    return lambda slot: F.when(slot == code, 1.0).otherwise(0.0)


def mapped_codes(column: Column, categories: Sequence[str]) -> Column:
    """0-based position of the exact value in a caller's list; anything else, NULL included, is -1."""
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), column)
    return (F.coalesce(position, F.lit(0)) - 1).cast("int")
