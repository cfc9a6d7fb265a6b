"""Find phrases whose words keep company, by exact counts over the whole corpus.

Phrases of one to four words are counted order by order.  A phrase can only be
frequent if both phrases that it has without its first and without its last word
are, so each order counts what the order before leaves possible.

The frequent phrases of all orders form sorted streams of counts: one in prefix
order, for the first part of a phrase and for phrases that go on after it, and
one in suffix order, for the last part and for phrases that begin before it.
Merging the streams gives every phrase the counts of its parts and of its
extensions, without a table of phrases in any task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.llm import hash_filter
from orderyard.llm.stash import stash
from orderyard.llm.textbytes import BASE, LOWER, RangeHash, chunks, mix, word_spans
from orderyard.session import read_table

# Bytes that no phrase spans, and those that separate words.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True
GAPS = BREAKS.copy()
GAPS[list(b" \t")] = True

LONGEST = 4

# Parts in which the phrases of a language are ranked before they meet.
RANKED_PARTS = 64


def _grams(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of words."""
    return reduce(lambda gram, word: mix(gram * np.uint64(BASE) + word), words)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [c.to_numpy().view(np.uint64) for c in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array(_grams(words).view(np.int64))],
                                         names=["gram"])


def _count(size: int, frequent) -> Callable[[Iterator[pa.RecordBatch]],
                                            Iterator[pa.RecordBatch]]:
    """Count the phrases of ``size`` words in runs of texts.

    Phrases with a part that can't be frequent are left out.  Single words come
    with their text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = pc.dictionary_encode(batch.column("lang"))
            code = langs.indices.to_numpy()
            for low, _, data, offsets in chunks(batch.column("text")):
                data = LOWER[data]
                starts, ends = word_spans(data, offsets, GAPS)
                text = np.searchsorted(offsets, starts, "right") - 1
                piece = np.cumsum(BREAKS[data])[starts] + text
                n = len(starts) - size + 1
                if n <= 0:
                    continue
                words = RangeHash(data).of(starts, ends)
                found = np.flatnonzero(piece[:n] == piece[size - 1:])
                if size > 1:
                    parts = _grams([words[k:k + n + 1] for k in range(size - 1)])
                    known = hash_filter.may_hold(frequent.value, parts)
                    found = found[(known[:-1] & known[1:])[found]]
                own = code[low + text[found]]
                gram = _grams([words[k:k + n] for k in range(size)])[found]
                _, first, times = np.unique(mix(gram + own.astype(np.uint64)),
                                            return_index=True, return_counts=True)
                found, own = found[first], own[first]
                columns = {"lang": langs.dictionary.take(pa.array(own)), "f": pa.array(times)}
                for k in range(size):
                    columns[f"w{k + 1}"] = pa.array(words[found + k].view(np.int64))
                if size == 1:
                    columns["word"] = pa.array(
                        [data[a:b].tobytes() for a, b in zip(starts[found], ends[found],
                                                             strict=True)]).cast(pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return count


def phrase_counts(docs: DataFrame, size: int, least: int, shorter: DataFrame | None
                  ) -> DataFrame:
    """Phrases of ``size`` words by language and how often they occur.

    ``shorter`` has the frequent phrases of one word less.
    """
    words = [f"w{k + 1}" for k in range(size)]
    keys = ["lang", *words, *(["word"] if size == 1 else [])]
    frequent = None
    if shorter is not None:
        frequent = docs.sparkSession.sparkContext.broadcast(hash_filter.build(
            shorter.select(words[:-1]).mapInArrow(_hashed, "gram bigint")))
    counted = docs.mapInArrow(
        _count(size, frequent), ", ".join(["lang string", "f bigint", *[f"{w} bigint" for w in words],
                                           *(["word string"] if size == 1 else [])]))
    counted = counted.groupBy(keys).agg(F.sum("f").alias("f"))
    return counted.filter(F.col("f") >= least) if size > 1 else counted


def _places(begin: int, length: int):
    """A run of a phrase's words, by places that may depend on other columns."""
    return F.expr(f"slice(words, {begin}, {length})")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, count: int = 2000
                 ) -> DataFrame:
    """The ``count`` phrases of each language whose parts occur together the most.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``,
    repeated rows each count.  Texts are lower-cased in A-Z and cut into pieces
    at punctuation and line breaks.  Phrases of 2 to 4 words with ``a`` >=
    ``least`` occurrences are rated by their weakest cut: 2,000,000 times ``a``
    over the occurrences ``l`` and ``r`` of both parts together, rounded down.
    A phrase goes if one longer phrase has ``covered`` percent of its
    occurrences; it is enough to look at phrases of one more word, as any longer
    one lies in such a phrase that is at least as frequent.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, by
    falling score, then falling ``a``, then phrase.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stash(phrase_counts(docs, 1, least, None), "words")
    orders = [words.filter(F.col("f") >= least)]
    for size in range(2, LONGEST + 1):
        orders.append(stash(phrase_counts(docs, size, least, orders[-1]), f"phrases-{size}"))
    streams = reduce(DataFrame.unionByName, [
        order.select("lang", F.array([f"w{k + 1}" for k in range(size)]).alias("words"), "f")
        for size, order in enumerate(orders, 1)])

    phrases = streams.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = (cuts.withColumns({"first": _places(1, "k"), "last": _places("k + 1", "size(words) - k")})
            .join(streams.select("lang", F.col("words").alias("first"), F.col("f").alias("l"))
                  .hint("merge"), ["lang", "first"])
            .join(streams.select("lang", F.col("words").alias("last"), F.col("f").alias("r"))
                  .hint("merge"), ["lang", "last"]))
    # Decimals hold products of any two counts.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (l + r)")
    weakest = (cuts.groupBy("lang", "words", "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))
    longer = (phrases.filter(F.size("words") > 2)
              .select("lang", "a", F.explode(F.array(
                  _places(1, "size(words) - 1"), _places(2, "size(words) - 1"))).alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longest")))
    rated = (weakest.join(longer.hint("merge"), ["lang", "words"], "left")
             .filter(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True))))

    # Only phrases that may be among the first need their text.
    highest = [F.desc("score"), F.desc("a")]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKED_PARTS))
    rated = (rated.withColumn("place", F.rank().over(
        Window.partitionBy("lang", part).orderBy(*highest))).filter(F.col("place") <= count))
    spelt = (rated.select("*", F.posexplode("words").alias("k", "w1"))
             .join(words.select("lang", "w1", "word"), ["lang", "w1"])
             .groupBy("lang", "words", "a", "l", "r", "score")
             .agg(F.array_sort(F.collect_list(F.struct("k", "word"))).alias("spelt"))
             .withColumn("phrase", F.concat_ws(" ", "spelt.word")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (spelt.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*highest, "phrase")))
        .filter(F.col("rank") <= count).join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the documents in each language."""
    return collocations(read_table(spark, data_dir, "documents"))
