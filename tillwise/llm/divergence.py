"""How far the word use of each source lies from that of its language's other sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.common import stored, table

#: A term is a run of letters; every character beyond ASCII counts as one.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCS = 10
TOP_TERMS = 10
#: Text counted at a time inside a task, and terms times sources of one matrix.
BLOCK_BYTES = 1 << 23
MATRIX_CELLS = 1 << 18


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts add up to ``BLOCK_BYTES``; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and a row without a term for each document."""
    for batch in batches:
        for block in blocks(batch, "text"):
            lang, source = block["lang"].dictionary_encode(), block["source"].dictionary_encode()
            pieces = pc.split_pattern_regex(pc.ascii_lower(block["text"]), BETWEEN_TERMS)
            doc, term = pc.list_parent_indices(pieces), pc.list_flatten(pieces)
            found = pc.not_equal(term, "")
            doc, term = doc.filter(found), term.filter(found).dictionary_encode()
            own = pa.table({"doc": doc, "term": term.indices}).group_by(["doc", "term"]).aggregate([([], "count_all")])
            named = pa.table(
                {
                    "lang": lang.indices.take(own["doc"].combine_chunks()),
                    "source": source.indices.take(own["doc"].combine_chunks()),
                    "term": own["term"],
                    "n": own["count_all"],
                }
            )
            sums = named.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
            groups = pa.table({"lang": lang.indices, "source": source.indices}).group_by(["lang", "source"]).aggregate([])
            seen = pa.concat_tables([sums.select(["lang", "source"]), groups.select(["lang", "source"])]).combine_chunks()
            none, zero = pa.nulls(len(groups), pa.string()), pa.array(np.zeros(len(groups), np.int64))
            columns = [
                lang.dictionary.take(seen["lang"].combine_chunks()),
                source.dictionary.take(seen["source"].combine_chunks()),
                pa.concat_arrays([term.dictionary.take(sums["term"].combine_chunks()), none]),
                pa.concat_arrays([sums["n_sum"].combine_chunks(), zero]),
                pa.concat_arrays([sums["n_count"].combine_chunks(), zero]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``floor(10**9 * part / whole)`` for part <= whole, by long division, so that no product overflows."""
    out = np.zeros(np.broadcast(part, whole).shape, np.int64)
    for _ in range(3):
        digit, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digit
    return out


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergences within one shard of a language's terms: each pair of sources, and the leading terms of each source."""
    names, total = np.array(sources["source"].to_pylist(), object), sources["total"].to_numpy()
    term = terms["term"].combine_chunks().dictionary_encode()
    by_bytes = pc.sort_indices(term.dictionary).to_numpy()
    vocabulary, place = term.dictionary.take(by_bytes), np.argsort(by_bytes)
    counts = np.zeros((len(names), len(vocabulary)), np.int64)
    row = pc.index_in(terms["source"].combine_chunks(), sources["source"].combine_chunks()).to_numpy()
    counts[row, place[term.indices.to_numpy()]] = terms["n"].to_numpy()

    pairs, best = np.zeros((len(names), len(names)), np.int64), []
    if len(vocabulary):
        spare = 2 * sources["kept_terms"][0].as_py()
        p = 1 + billionths(counts + 2, total[:, None] + spare)
        q = 1 + billionths(counts.sum(axis=0) + 2, total.sum() + spare)
        for i in range(len(names)):
            pairs[i, i:] = distance(p[i], p[i:]).sum(axis=1)
            value = distance(p[i], q)
            over = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            over = over[np.argsort(-value[over], kind="stable")][:TOP_TERMS]
            best += [(names[i], "term", vocabulary[int(t)].as_py(), int(value[t])) for t in over]
        pairs = np.maximum(pairs, pairs.T)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    out = [*best, *zip(names[one], ["pair"] * len(one), names[other], pairs[one, other].tolist())]
    columns = list(zip(*out)) or [(), (), (), ()]
    types = [pa.string(), pa.string(), pa.string(), pa.int64()]
    made = pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["source", "part", "item", "value"])
    return made.add_column(0, "lang", pa.array([sources["lang"][0].as_py()] * len(out), pa.string()))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Compare every source's term frequencies with the other sources of its language and with the language.

    Reads ``text``, ``lang`` and ``source``; null means an empty one.  A language keeps the terms of at
    least ``least_docs`` of its documents; repeated rows are documents of their own.  Frequencies are
    smoothed, whole billionths, and the distance of two is their squared difference over their sum.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the summed
    distance to each other source, in part ``term`` the ten terms that the source uses most beyond its
    language's share.  A language with one source has no pairs; one without kept terms has distances of 0.
    """
    text, lang, source = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source"))
    partial = docs.select(text, lang, source).mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    counts = stored(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    kept = stored(kept.where(F.col("docs") >= least_docs).select("lang", "term"), "divergence")
    terms = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n"), "divergence")

    groups = counts.where("term is null").select("lang", "source")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"))
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(sizes, "lang", "left").na.fill(0, ["kept_terms"])
    shards = F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("kept_terms") / MATRIX_CELLS)).cast("int")
    langs = stored(langs.select("lang", "kept_terms", shards.alias("shards")), "divergence")

    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    dealt = terms.join(langs, "lang").select("lang", shard.alias("shard"), "source", "term", "n")
    known = groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(langs, "lang")
    known = known.select("lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source", "total", "kept_terms")
    matrices = dealt.groupBy("lang", "shard").cogroup(known.groupBy("lang", "shard"))
    values = matrices.applyInArrow(compared, "lang string, source string, part string, item string, value long")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source of ``documents``."""
    return source_divergence(table(spark, folder, "documents"))
