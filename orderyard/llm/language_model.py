"""Score texts with a Katz backoff model learnt from the corpus.

Tokens are lower-cased words and one end mark for each text.  The model is a
bigram model over all words of the training texts.  A seen bigram has its
Good-Turing discounted count over the count of its first word and one more.
What that leaves over is spread over the unseen successors by their unigram
probabilities, with a backoff weight that makes the sum over all successors
exactly one.  A word that no training text has is an unseen successor of every
word, so every context has something to back off to.

Texts are kept in blocks.  A block asks for the corpus-wide count of each of its
distinct words and bigrams once, however often and in however many texts they
occur; the questions are dealt out by n-gram, and the answers go back to the
block, which then scores its texts.  Neither a frequent n-gram nor a frequent
word gathers in one task, and no table of words is sent to all tasks.  Backoff
weights, which only bigrams unseen in training need, are joined in at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderyard.llm.stash import rows_at_once, stash
from orderyard.llm.textbytes import BASE, chunks, mix, word_hashes
from orderyard.session import read_table

# Counts up to this are discounted.
DISCOUNTED = 5

# Tokens of a block of texts, and tokens whose n-grams one task counts at a time.
BLOCK_TOKENS = 300_000
BUCKET_TOKENS = 1_000_000

END_HASH = np.uint64(0x452821E638D01377)
BEGIN_HASH = np.uint64(0xBE5466CF34E90C6C)
ONE, HALF = np.uint64(1), np.uint64(32)

# Bits of a text's number that tell it from others of its block, and of a
# block's number that tell it from others of its partition.
TEXT_BITS, BLOCK_BITS = 22, 21

# Small numbers by the million: this codec takes fewer than eight bits for each.
CODEC = "zstd"

ASKED = "block bigint, bucket int, keys binary, counts binary"

# The first answer of each bucket also has its number of distinct training words
# and of bigrams by count (1 to 6).
ANSWERS = "block bigint, bucket int, counts binary, types bigint, by_count array<bigint>"


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and end row, token hashes and tokens in each text, of blocks of texts."""
    first, parts, size = 0, [], 0
    for _, high, data, offsets in chunks(batch.column("text")):
        words, begins = word_hashes(data, offsets)
        parts.append((np.insert(words, begins[1:], END_HASH), np.diff(begins) + 1))
        size += len(parts[-1][0])
        if size >= BLOCK_TOKENS or high == batch.num_rows:
            yield first, high, *map(np.concatenate, zip(*parts, strict=True))
            first, parts, size = high, [], 0


def _planes(values: np.ndarray) -> bytes:
    """Bytes of numbers by significance, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _joined(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Rows with nulls in the columns that aren't given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
         for f in schema], schema=schema)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, each token as its word's place among the block's words."""
    block = TaskContext.get().partitionId() << BLOCK_BITS
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for low, high, hashes, lengths in _tokens(batch):
            words, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-count)
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words))
            learnt = training[low:high]
            columns = {
                "block": pa.array([block]),
                "doc_ids": pa.ListArray.from_arrays(
                    pa.array([0, high - low], pa.int32()),
                    batch.column("doc_id").slice(low, high - low)),
                "training": pa.array([learnt.tobytes()]),
                "lengths": pa.array([_planes(lengths.astype(np.int64))]),
                "words": pa.array([words[order].tobytes()]),
                "tokens": pa.array([_planes(rank[place])]),
                "size": pa.array([len(hashes)]),
                "learnt": pa.array([int(lengths[learnt].sum())])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
            block += 1


class Block:
    """The distinct words and bigrams of a block of texts.

    Keys of words are even and those of bigrams odd.  They are dealt out by
    their upper bits, so sorted keys are sorted by bucket too.
    """

    def __init__(self, row: dict, buckets: int):
        self.training = np.frombuffer(row["training"], bool)
        self.lengths = _joined(row["lengths"], np.int64)
        self.tokens = _joined(row["tokens"], np.uint32)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.words = np.append(np.frombuffer(row["words"], np.uint64), BEGIN_HASH)
        before = np.roll(self.tokens, 1)
        before[np.cumsum(self.lengths) - self.lengths] = len(self.words) - 1
        pairs, self.pair = np.unique(before.astype(np.uint64) << HALF | self.tokens,
                                     return_inverse=True)
        self.before = (pairs >> HALF).astype(np.int64)
        self.own = pairs.astype(np.uint32)
        keys = np.concatenate([
            mix(self.words) & ~ONE,
            mix(mix(self.words[self.before]) * np.uint64(BASE) + self.words[self.own]) | ONE])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.edges = np.searchsorted(_bucket(self.keys, buckets), np.arange(buckets + 1))

    def counts(self) -> np.ndarray:
        """For each key twice its count in training texts, plus a mark.

        The mark is one for words that other texts have.
        """
        learnt = self.training[self.text]
        words = np.bincount(self.tokens, learnt, len(self.words)).astype(np.int64)
        words[-1] = self.training.sum()
        every = np.bincount(self.tokens, minlength=len(self.words))
        every[-1] = len(self.training)
        pairs = np.bincount(self.pair, learnt, len(self.before)).astype(np.int64)
        return np.concatenate([words * 2 + (every > words), pairs * 2]
                              )[self.order].astype(np.uint32)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> HALF) * np.uint64(buckets) >> HALF


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys of each block and their counts in it, by bucket."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, buckets)
            counts = block.counts()
            used = np.flatnonzero(np.diff(block.edges))
            parts = [slice(*block.edges[b:b + 2]) for b in used]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["block"]] * len(used), pa.int64()), pa.array(used, pa.int32()),
                pa.array([_planes(block.keys[p]) for p in parts], pa.binary()),
                pa.array([_planes(counts[p]) for p in parts], pa.binary())],
                names=["block", "bucket", "keys", "counts"])
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus-wide counts of one bucket's keys, for each block that asks.

    They are doubled and marked like those of the blocks.  A bigram is marked
    for one of the blocks that have it, which alone adds it to its context.
    """
    blocks = asked.column("block")
    keys = [_joined(k.as_py(), np.uint64) for k in asked.column("keys")]
    ends = np.cumsum([0, *map(len, keys)])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_pair = (keys[first] & ONE).astype(bool)
    del keys
    counts = np.concatenate([_joined(c.as_py(), np.uint32) for c in asked.column("counts")])
    counts = counts[order]
    n = np.add.reduceat(counts >> 1, first, dtype=np.int64)
    marked = ~is_pair & (np.add.reduceat(counts & 1, first) > 0)
    del counts
    answers = np.empty(len(order), np.int64)
    answers[order] = np.repeat(n * 2 + marked, np.diff(np.append(first, len(order))))
    answers[order[first[is_pair]]] += 1
    rest = [None] * (len(blocks) - 1)
    by_count = np.bincount(np.minimum(n[is_pair], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return pa.table({
        "block": blocks, "bucket": asked.column("bucket"),
        "counts": pa.array([_planes(answers[a:b]) for a, b in
                            zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
        "types": pa.array([int((n[~is_pair] > 0).sum()), *rest], pa.int64()),
        "by_count": pa.array([by_count[1:DISCOUNTED + 2].tolist(), *rest],
                             pa.list_(pa.int64()))})


def discounts(types_by_count: list[int]) -> np.ndarray:
    """Good-Turing discount ratios of the counts 1 to 5, after Katz.

    ``types_by_count`` has the number of bigrams seen once, twice and so on.
    A ratio that the data can't support stays 1.
    """
    n = np.array(types_by_count, float)
    out = np.ones(DISCOUNTED)
    if n[0]:
        top = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        for r in range(1, DISCOUNTED + 1):
            if n[r - 1] and top < 1:
                ratio = ((r + 1) * n[r] / n[r - 1] / r - top) / (1 - top)
                out[r - 1] = ratio if 0 < ratio < 1 else 1
    return out


def _score(buckets: int, size: int, ratios: np.ndarray, schema: pa.Schema
           ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of texts without backoff weights, and what these weights need.

    ``size`` is the denominator of unigram probabilities.  Rows of texts have
    text, doc_id and the sums.  Rows with kept and covered have what a block
    adds to a context: the probability of seen successors and their unigram
    probability.  Rows with texts name the texts, once for each unseen
    bigram, that need the weight of a context.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, buckets)
            answers = np.empty(len(block.order), np.int64)
            answers[block.order] = np.concatenate(
                [_joined(a["counts"], np.int64)
                 for a in sorted(row["answers"], key=lambda a: a["bucket"])])
            marked, answers = answers & 1 > 0, answers >> 1
            words, pairs = np.split(answers, [len(block.words)])
            needed, own_pair = np.split(marked, [len(block.words)])
            chance = (words + 1) / size
            kept = pairs.astype(float)
            few = (pairs > 0) & (pairs <= DISCOUNTED)
            kept[few] *= ratios[pairs[few] - 1]
            kept /= words[block.before] + 1
            logs = np.log10(np.where(pairs > 0, kept, chance[block.own]))

            def total(values: np.ndarray, block=block) -> np.ndarray:
                return np.bincount(block.text, values, len(block.lengths))

            texts = (row["block"] << TEXT_BITS) + np.arange(len(block.lengths))
            yield _batch(schema, text=texts, doc_id=row["doc_ids"], n_tokens=block.lengths,
                         n_known=total((words > 0)[block.tokens]).astype(np.int64),
                         base_score=total(np.log10(chance)[block.tokens]),
                         score=total(logs[block.pair]))
            own = np.flatnonzero(own_pair & (pairs > 0) & needed[block.before])
            context, place = np.unique(block.before[own], return_inverse=True)
            yield _batch(schema, context=block.words[context].view(np.int64),
                         kept=np.bincount(place, kept[own], len(context)),
                         covered=np.bincount(place, chance[block.own[own]], len(context)))
            unseen = np.flatnonzero((pairs == 0)[block.pair])
            before = block.before[block.pair[unseen]]
            order = np.argsort(before, kind="stable")
            context, begins = np.unique(before[order], return_index=True)
            yield _batch(schema, context=block.words[context].view(np.int64),
                         texts=pa.ListArray.from_arrays(
                             pa.array(np.append(begins, len(order)), pa.int32()),
                             pa.array(texts[block.text[unseen[order]]])))
    return score


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) under a model of some of them.

    The model is learnt from the rows where ``training`` is true.  Returns
    doc_id, n_tokens, n_known (tokens that training texts have), train_tokens,
    base_score and score: the logarithms to base 10 of the text's probability
    in an add-one unigram model and in the backoff model.  A null text is empty
    and has its end mark alone.  Repeated rows are each learnt from and scored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = stash(docs.select("doc_id", "text",
                               F.coalesce(training, F.lit(False)).alias("training"))
                   .mapInArrow(_pack, f"block bigint, doc_ids array<{kind}>, training binary,"
                                      " lengths binary, words binary, tokens binary,"
                                      " size bigint, learnt bigint"), "blocks", CODEC)
    every, tokens = (int(x or 0) for x in blocks.agg(F.sum("size"), F.sum("learnt")).first())
    buckets = 8 + math.ceil(every / BUCKET_TOKENS)
    with rows_at_once(docs.sparkSession, 2):
        answers = stash(blocks.drop("doc_ids").mapInArrow(_ask(buckets), ASKED)
                        .groupBy("bucket").applyInArrow(_answer, ANSWERS), "counts", CODEC)
    sums = answers.agg(F.sum("types"), *[F.sum(F.col("by_count")[r])
                                         for r in range(DISCOUNTED + 1)]).first()
    types, *by_count = (int(x or 0) for x in sums)
    # The begin mark is counted like a word but isn't one.
    types -= tokens > 0
    parts = (f"text bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base_score double,"
             " score double, context bigint, kept double, covered double, texts array<bigint>")
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], parts).schema)
    with rows_at_once(docs.sparkSession, 2):
        parts = stash(
            blocks.join(answers.groupBy("block").agg(
                F.collect_list(F.struct("bucket", "counts")).alias("answers")), "block")
            .mapInArrow(_score(buckets, tokens + types + 1, discounts(by_count), schema), parts),
            "scores")
    weights = parts.filter("kept is not null").groupBy("context").agg(
        F.log10((1 - F.sum("kept")) / (1 - F.sum("covered"))).alias("weight"))
    backed_off = (parts.filter("texts is not null").select("context", "texts")
                  .join(weights, "context").select(F.explode("texts").alias("text"), "weight")
                  .groupBy("text").agg(F.sum("weight").alias("weight")))
    return parts.filter("text is not null").join(backed_off, "text", "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def held_out() -> Column:
    """Documents that the model doesn't learn from: one in seven, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
