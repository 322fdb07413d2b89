"""Items to recommend, from what is bought together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.splits import consecutive_positions
from tillwise.session import run_folder

#: A task holds the shares of some candidates with all items as a matrix of about this many cells (32 MB).
MATRIX_CELLS = 1 << 22
#: About this many bought items pass through one copy of a matrix.
BOUGHT_PER_TASK = 1 << 24
#: Scores are compared and returned in units of this size, so that rounding errors of sums don't break ties.
SCORE_UNIT = 1e-9


class Candidates:
    """Some candidates' shares with every item: a row per item, a column per candidate."""

    def __init__(self, columns: pd.DataFrame, items: int):
        self.numbers = columns["candidate"].to_numpy(np.int64)
        order = np.argsort(self.numbers)
        self.numbers = self.numbers[order]
        self.shares = np.zeros((items, len(order)))
        for place, row in enumerate(order):
            self.shares[columns["items"].iat[row], place] = columns["shares"].iat[row]

    def best(self, items: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` candidates outside ``items`` with the highest scores: score, candidate and the item that adds most."""
        own = self.shares[items]
        scores = np.floor(own.sum(axis=0) / SCORE_UNIT + 0.5).astype(np.int64)
        scores[np.isin(self.numbers, items)] = 0
        if len(scores) > k:
            # Ties with the k-th score stay in, so that the sort below can settle them.
            chosen = np.flatnonzero(scores >= max(1, np.partition(scores, -k)[-k]))
        else:
            chosen = np.flatnonzero(scores)
        chosen = chosen[np.argsort(-scores[chosen], kind="stable")[:k]]
        reason = items[own[:, chosen].argmax(axis=0)] if len(chosen) else chosen
        return list(zip(scores[chosen].tolist(), self.numbers[chosen].tolist(), reason.tolist()))


def recommend(bought: DataFrame, shares: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` items for each customer among those that the customer hasn't bought.

    ``bought`` has distinct rows of ``customer_id`` and ``item``; ``shares`` has ``item``, ``candidate`` and ``share``, how
    much having the item speaks for the candidate.  A candidate's score is the sum of its shares with all items
    bought, to nine decimals; ties go to the smaller candidate.  Returns ``customer_id``, ``rank``, ``candidate``,
    ``score`` and ``because_of``, the bought item with the largest share, ties to the smallest.

    Customers with the same items are scored once.  Joining purchases with shares would give a row for each purchase and
    candidate; instead each task holds a block of candidates as a matrix, through which the customers' items stream.
    """
    spark = bought.sparkSession
    target = run_folder(spark, "recommendations")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.schema(df.schema).parquet(f"{target}/{name}")

    shares = kept(shares, "shares")
    items = shares.select("item").union(shares.select("candidate")).distinct().withColumn("all", F.lit(0))
    numbered = kept(consecutive_positions(items, "all", [F.col("item")]).select("item", F.col("position").cast("int").alias("number")), "items")
    n_items = numbered.count()
    candidates = numbered.select(F.col("item").alias("candidate"), F.col("number").alias("candidate_number"))
    pairs = shares.join(numbered, "item").join(candidates, "candidate")
    columns = pairs.groupBy(F.col("candidate_number").alias("candidate")).agg(
        F.collect_list(F.struct("number", "share")).alias("pairs")
    )
    columns = columns.select("candidate", F.col("pairs.number").alias("items"), F.col("pairs.share").alias("shares"))

    baskets = bought.join(numbered, "item").groupBy("customer_id").agg(F.sort_array(F.collect_set("number")).alias("items"))
    baskets = kept(baskets.withColumn("basket", F.md5(F.array_join("items", ",").cast("binary"))), "baskets")
    distinct = baskets.groupBy("basket").agg(F.first("items").alias("items"))
    n_bought = baskets.agg(F.sum(F.size("items"))).first()[0] or 0

    cores = spark.sparkContext.defaultParallelism
    blocks = min(max(1, n_items), max(cores, -(-n_items * n_items // MATRIX_CELLS)))
    groups = -(-n_bought // BOUGHT_PER_TASK) or 1
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = columns.select("*", (F.col("candidate") % blocks).alias("block"), every_group.alias("group"))
    asked = distinct.select("*", F.pmod(F.xxhash64("basket"), F.lit(groups)).cast("int").alias("group"), every_block.alias("block"))
    dealt = held.unionByName(asked, allowMissingColumns=True).withColumn("task", F.col("block") * groups + F.col("group"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, waiting, matrix = None, [], None
        for batch in batches:
            for (own, asks), part in batch.groupby(["task", "asks"]):
                if own != task:
                    task, waiting, matrix = own, [], None
                if not asks:
                    waiting.append(part)
                    continue
                if waiting:
                    matrix, waiting = Candidates(pd.concat(waiting), n_items), []
                found = [(key, *best) for key, held_items in zip(part["basket"], part["items"]) for best in matrix.best(held_items, k)]
                yield pd.DataFrame(found, columns=["basket", "units", "candidate_number", "number"])

    rows = dealt.select("task", F.col("basket").isNotNull().alias("asks"), "candidate", "items", "shares", "basket")
    rows = rows.repartition(blocks * groups, "task").sortWithinPartitions("task", "asks")
    found = rows.mapInPandas(scored, "basket string, units long, candidate_number int, number int")
    order = Window.partitionBy("basket").orderBy(F.desc("units"), "candidate_number")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    best = best.join(candidates, "candidate_number").join(numbered.withColumnRenamed("item", "because_of"), "number")
    score = F.round(F.col("units") * SCORE_UNIT, 9)
    named = kept(best.select("basket", "rank", "candidate", score.alias("score"), "because_of"), "best")
    return baskets.select("customer_id", "basket").join(named, "basket").drop("basket")
