"""Exact nearest vectors by inner product with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table

PIVOTS = 32
#: Components and pivot distances of the vectors that a task holds at once.
FRAGMENT_VALUES = 1 << 23
QUERY_EVERY = 50


def as_matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.map(len).to_numpy(int)
    width = max(width, lengths.max(initial=0))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate([*vectors, np.zeros(0)])
    return out


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T, 0))


class Fragment:
    """A part of the vectors with the distance of each to some of them, the pivots."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.copies = rows["vec_id"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
        self.vectors = as_matrix(rows["vector"])
        self.norms = (self.vectors**2).sum(1)
        self.pivots = self.vectors[np.random.default_rng(0).permutation(len(rows))[:PIVOTS]]
        self.apart = distances(self.vectors, self.pivots)

    def best(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """The k highest inner products of each query with vectors of other ids, ties to the smaller id.

        The distances of a query and a vector to one pivot differ by at most their own distance.  The largest
        difference over all pivots therefore bounds the distance from below and the inner
        product from above.  Vectors are evaluated by falling bound, until the k-th best product exceeds every bound left.
        """
        asked, width = as_matrix(queries["vector"], self.vectors.shape[1]), self.vectors.shape[1]
        # Components beyond the longest vector here add to a query's length, but to no product.
        asked, found = asked[:, :width], []
        for query, far, own, key in zip(asked, distances(asked, self.pivots), queries["vec_id"], queries["query_key"]):
            apart = np.abs(self.apart - far).max(axis=1) * (1 - 1e-9)
            bound = (self.norms + query @ query - apart**2) / 2 + 1e-6 * (1 + self.norms)
            order, scores, places, take, at = np.argsort(-bound), np.zeros(0), np.zeros(0, int), 64, 0
            while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[k - 1]):
                part = order[at : at + take]
                part = part[self.ids[part] != own]
                scores, places = np.concatenate([scores, self.vectors[part] @ query]), np.concatenate([places, part])
                best = np.lexsort((self.ids[places], -scores))[:k]
                scores, places, at, take = scores[best], places[best], at + take, 2 * take
            found.append((np.full(len(places), own), np.full(len(places), key), self.ids[places], scores.astype(np.int64), self.copies[places]))
        names = ["query_id", "query_key", "vec_id", "score", "copies"]
        return pd.DataFrame(dict(zip(names, (np.concatenate(column) for column in zip(*found)))))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Reads ``vec_id`` (long) and ``vector`` (array of whole numbers).  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller vec_id.  Rows with a null id or vector, or with null
    components, take no part; shorter vectors count as filled up with zeros.  Repeated
    query rows are one query; rows that share an id but not a vector are queries of their own.

    The vectors are dealt into fragments of bounded size.  Each fragment is held by one task, through which all
    queries stream; the k best of each query in each fragment are then ranked together.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(usable).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    # No answer holds more than k copies of a row, so copies travel as a number.
    rows = rows.groupBy("vec_id", "vector").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("copies"))
    rows = stored(rows.withColumn("query_key", F.xxhash64("vec_id", "vector")), "vectors")
    values = rows.agg(F.sum(F.size("vector") + PIVOTS)).first()[0] or 0
    fragments = max(-(-values // FRAGMENT_VALUES), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(fragments - 1)).cast("array<long>"))
    held = rows.select("*", F.pmod("query_key", F.lit(fragments)).alias("fragment"), F.lit(False).alias("asks"))
    asked = rows.where(is_query).select("*", everywhere.alias("fragment"), F.lit(True).alias("asks"))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting, fragment = None, [], None
        for batch in batches:
            for (own, asks), part in batch.groupby(["fragment", "asks"]):
                if own != number:
                    number, waiting, fragment = own, [], None
                if not asks:
                    waiting.append(part)
                    continue
                if waiting:
                    fragment, waiting = Fragment(pd.concat(waiting)), []
                if fragment:
                    yield fragment.best(part, k)

    dealt = held.unionByName(asked).repartition(fragments, "fragment").sortWithinPartitions("fragment", "asks")
    found = dealt.mapInPandas(searched, "query_id long, query_key long, vec_id long, score long, copies long")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by the inner product of their 256ths."""
    rows = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_products(rows.where(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % QUERY_EVERY == 0)
