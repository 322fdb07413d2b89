"""Seeded splits, folds and shuffled batches.

Assignments are pure functions of a seed and the row's id (``functions.hashing``),
so they are repeatable, identical under any partitioning and computable row by
row without a shuffle.  Shuffled batches need consecutive positions, which come
from a distributed sort and per-partition offsets, never from a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.hashing import seeded_draw
from tillwise.session import ensure_checkpoint_dir

HALF_RANGE = 2_147_483_648  # 2**31: half of the 32-bit draw range


def train_test_split(key: str, seed: int = 0, test_share: float = 0.5) -> Column:
    """'test' or 'train' for each row from the draw md5('<seed>:<key>')."""
    cut = int(round(test_share * 2 * HALF_RANGE))
    return F.when(seeded_draw(f"{seed}:", F.col(key)) < F.lit(cut), F.lit("test")).otherwise(F.lit("train"))


def kfold(key: str, n_folds: int, seed: int, repeat: int = 0) -> Column:
    """Fold 0..n_folds-1 from the draw md5('<seed>:<repeat>:<key>') mod n_folds (unstratified)."""
    return (seeded_draw(f"{seed}:{repeat}:", F.col(key)) % F.lit(n_folds)).cast("int")


def consecutive_positions(df: DataFrame, group: str, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 0-based consecutive positions within each ``group`` value under ``order``.

    The table is range-partitioned and sorted by (group, order) across all
    tasks; each row's id from ``monotonically_increasing_id`` then holds its
    partition and its index inside it.  Per-partition counts (one row per
    partition) give each partition its starting offset, and each group's first
    global position is subtracted.  The sorted rows are checkpointed first so
    that both uses see the same partition layout.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(F.col(group), *order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    with_part = sorted_rows.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    placed = with_part.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + F.col("_local"))
    starts = placed.groupBy(group).agg(F.min("_global").alias("_start"))
    return (
        placed.join(F.broadcast(starts), group)
        .withColumn(name, F.col("_global") - F.col("_start"))
        .drop("_mid", "_part", "_local", "_offset", "_global", "_start")
    )


def shuffled_batches(
    df: DataFrame,
    key: str,
    seed: int,
    epochs: int,
    batch_size: int,
    tie_break: Sequence[str],
) -> DataFrame:
    """One row per (epoch, input row) with its position and batch in that epoch's shuffle.

    Epoch e orders rows by md5('<seed>:<e>:<key>') as hex text, then by
    ``tie_break`` columns; the row at position r is in batch r // batch_size.
    """
    repeated = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))).withColumn("epoch", F.col("epoch").cast("int"))
    shuffle_key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("epoch").cast("string"), F.lit(":"), F.col(key).cast("string")))
    keyed = repeated.withColumn("_shuffle", shuffle_key)
    positioned = consecutive_positions(keyed, "epoch", [F.col("_shuffle"), *[F.col(c) for c in tie_break]])
    return positioned.withColumn("batch", F.floor(F.col("position") / F.lit(batch_size)).cast("long")).drop("_shuffle")


def stratified_kfold(df: DataFrame, key: str, label: str, n_folds: int, seed: int, repeat: int = 0) -> DataFrame:
    """Add ``fold``: within each class, rows in seeded-hash order are dealt to folds in turn.

    Every fold gets each class's rows to within one.  The per-class positions
    come from ``consecutive_positions`` (a distributed sort), so a class
    holding most rows is never gathered into one task.
    """
    keyed = df.withColumn("_draw", seeded_draw(f"{seed}:{repeat}:", F.col(key)))
    positioned = consecutive_positions(keyed, label, [F.col("_draw"), F.col(key)], name="_pos")
    return positioned.withColumn("fold", (F.col("_pos") % F.lit(n_folds)).cast("int")).drop("_draw", "_pos")
