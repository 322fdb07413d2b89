"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import run_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return.  ``bytes.split()`` cuts at exactly these six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage: what follows survives lost executors without recomputing ``df``,
    and a join over the stored rows can split a skewed key.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def through_pandas(name: str) -> Column:
    """An id as text, because pandas turns whole numbers beside nulls into floats and rounds large ones."""
    return F.col(name).cast("string").alias(name)


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut in two."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        last = int((keys == keys[-1]).argmax())
        if last:
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = [batch.iloc[last:]]
        elif held and held[-1][key].iloc[-1] != keys[-1]:
            yield pd.concat(held, ignore_index=True)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
