"""Seeded, portable row hashes for splits, folds and shuffles.

A row's draw is the first 8 hex digits of ``md5('<seed>:<...>:<id>')`` read as
an unsigned 32-bit number.  It depends only on the seed and the row's id, never
on partitioning, row order or the run, and any engine with md5 can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_text(prefix: str, key: Column) -> Column:
    return F.concat(F.lit(prefix), key.cast("string"))


def md5_prefix32(text: Column) -> Column:
    """First 8 hex digits of md5(text) as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_draw(prefix: str, key: Column) -> Column:
    """Unsigned 32-bit draw for ``key`` under ``prefix`` (for example ``'12883823:0:'``)."""
    return md5_prefix32(seeded_text(prefix, key))
