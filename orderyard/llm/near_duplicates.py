"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold.  The steps are:

1. Every document gets MinHash samples of its shingle set.  Documents with the
   same set become one node, so exact copies never meet each other again.
   The samples are cut into bands; nodes that agree in a whole band share a
   bucket.
2. Nodes that share a bucket get an odd sketch: each of many further samples
   flips one bit of a bitmap.  The population count of two XORed sketches
   tells a high similarity precisely, at a few machine words per node.
3. In every bucket all nodes are first held against one pivot node, which
   costs one pair per member however large the bucket is.  Pairs whose
   sketches are close enough are confirmed on their full shingle sets, and
   confirmed links are merged into components.
4. Whatever pair of a bucket still lies in two different components is then
   examined as well, so no link that would join two components is missed.
   Shingles that no other such node has can't be shared; counting them rules
   out most of these pairs before their sketches are compared.

With 32 bands of 5 samples a pair at similarity 0.8 is missed with a chance of
about 3 in a million, and a more similar pair with less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm.components import connected_components
from orderyard.llm.stash import lookup, stash
from orderyard.llm.textbytes import (chunks, mix, shingle_hashes, word_hashes)
from orderyard.session import read_table

BANDS = 32
BAND_SAMPLES = 5
SKETCH_SAMPLES = 4096
SKETCH_BITS = 8192

# How far a sketch may put a pair below its similarity: over 4 deviations.
SKETCH_SLACK = 0.04

# Pivot rounds before the remaining pairs are examined one by one.
PIVOT_ROUNDS = 3

# Keys of this many documents may be sent to every task: 16 MB.
KEY_LIMIT = 1_000_000

SIGNATURE_SCHEMA = ("doc_id bigint, text_key bigint, n_shingles bigint,"
                    " node bigint, bands array<bigint>")

MULTIPLIERS = mix(np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def _samples(hashes: np.ndarray, begins: np.ndarray, count: int) -> np.ndarray:
    """MinHash samples of each shingle set; zeros for an empty set."""
    out = np.zeros((len(begins) - 1, count), np.uint64)
    multipliers = MULTIPLIERS[:count, None]
    # Long sets go through in pieces that stay in cache.
    piece = (1 << 18) // count
    for i in np.flatnonzero(np.diff(begins)):
        own = hashes[begins[i]:begins[i + 1]]
        out[i] = np.min([(multipliers * own[k:k + piece]).min(axis=1)
                         for k in range(0, len(own), piece)], axis=0)
    return mix(out + MULTIPLIERS[:count])


def _signatures(shingle_words: int):
    """Task that turns (doc_id, text, text_key) into signature rows."""
    powers = np.uint64(BAND_WEIGHT) ** np.arange(BAND_SAMPLES, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text")):
                n = high - low
                hashes, begins = shingle_hashes(*word_hashes(data, offsets),
                                                shingle_words)
                size = np.diff(begins)
                full = np.flatnonzero(size)
                node = np.zeros(n, np.uint64)
                if len(full):
                    node[full] = mix(
                        np.add.reduceat(mix(hashes), begins[full])
                        ^ np.bitwise_xor.reduceat(hashes, begins[full]))
                samples = _samples(hashes, begins, BANDS * BAND_SAMPLES)
                band = mix((samples.reshape(n, BANDS, BAND_SAMPLES) * powers)
                           .sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                none = pa.array(size == 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, n),
                    batch.column("text_key").slice(low, n),
                    pa.array(size.astype(np.int64)),
                    pa.array(node.view(np.int64), mask=size == 0),
                    _lists(band.view(np.int64), none),
                ], names=["doc_id", "text_key", "n_shingles", "node", "bands"])
    return sign


def _sketches(shingle_words: int):
    """Task that adds shingle count and odd sketch to (node, text)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text")):
                hashes, begins = shingle_hashes(*word_hashes(data, offsets),
                                                shingle_words)
                bit = _samples(hashes, begins, SKETCH_SAMPLES) % np.uint64(SKETCH_BITS)
                parity = np.stack([np.bincount(row, minlength=SKETCH_BITS) & 1
                                   for row in bit.astype(np.int64)]).astype(np.uint8)
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(begins)),
                     _lists(np.packbits(parity, axis=1).view(np.int64))],
                    names=["node", "text", "size", "sketch"])
    return sketch


BAND_WEIGHT = 0xD6E8FEB86659FD93


def _lists(rows: np.ndarray, none: pa.Array | None = None) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, rows.size + 1, width, dtype=np.int32)),
        pa.array(rows.ravel()), mask=none)


def _confirm(shingle_words: int, percent: int):
    """Task that keeps the pairs whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            while row < batch.num_rows:
                # Both texts of a pair go into one run of texts.
                size = min(256, batch.num_rows - row)
                part = batch.slice(row, size)
                texts = pa.concat_arrays([part.column("text_a"),
                                          part.column("text_b")])
                sets: list[np.ndarray] = []
                for _, _, data, offsets in chunks(texts):
                    hashes, begins = shingle_hashes(
                        *word_hashes(data, offsets), shingle_words)
                    sets += np.split(hashes, begins[1:-1])
                keep = []
                for a, b in zip(sets[:size], sets[size:], strict=True):
                    both = np.concatenate([a, b])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * shared
                                >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
                row += size
    return confirm


def sketch_distance(a: Column | str, b: Column | str) -> Column:
    """Bits in which two odd sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda s, x: s + x)


def sketch_limit(similarity: float) -> int:
    """Expected differing bits of two sets of the given similarity."""
    spread = math.exp(-4 * SKETCH_SAMPLES * (1 - similarity) / SKETCH_BITS)
    return round(SKETCH_BITS / 2 * (1 - spread))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Rows doc_id, text_key, n_shingles and root, which names the group."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.xxhash64("text").alias("text_key"))
    signed = stash(docs.mapInArrow(_signatures(shingle_words),
                                   SIGNATURE_SCHEMA), "signatures")
    # One bucket row per band and node; buckets of a single node go at once.
    banded = (signed.filter("node is not null")
              .select("node", F.explode("bands").alias("bucket")))
    shared = (banded.groupBy("bucket")
              .agg(F.min("node").alias("x"), F.max("node").alias("y"))
              .filter("x != y").select("bucket"))
    crowd = stash(banded.join(shared, "bucket").distinct(), "buckets")
    nodes = stash(signed.join(crowd.select("node").distinct(), "node")
                  .groupBy("node").agg(F.min("text_key").alias("text_key"),
                                       F.first("bands").alias("bands")), "nodes")
    roots = _components(docs, crowd, nodes, shingle_words, percent)
    own = signed.select("doc_id", "text_key", "n_shingles", "node")
    if roots is None:
        return own.withColumnRenamed("node", "root")
    return own.join(roots, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal text.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the row has that id) for every row.  A text that
    is null, empty or only white space has no shingles, is linked with nothing
    and is its own component.  Rows that repeat a doc_id are grouped by their
    own texts; null ids count only if a group has no other.  Columns other
    than doc_id and text are not read.
    """
    own = _grouped(docs, shingle_words, percent)
    first = (own.filter("root is not null").groupBy("root")
             .agg(F.min("doc_id").alias("first_id")))
    return (own.join(first, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("root").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """Keep one row of every group of near-equal texts, with all its columns.

    The row with the smallest doc_id stays (a null id only if the group has no
    other), and one of rows that repeat both doc_id and text.  Texts without
    words are all kept.
    """
    own = _grouped(docs, shingle_words, percent).filter("root is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    top = own.groupBy("root").agg(F.min(order).alias("top"))
    rows = (own.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
            .join(top, "root")
            .select("doc_id", "text_key", "n", (order != F.col("top")).alias("extra")))
    rows = stash(rows.filter("extra or n > 1"), "extra-rows")

    def among(df: DataFrame) -> Column:
        return (F.col("doc_id").eqNullSafe(df["id"])
                & (F.xxhash64("text") == df["text_key"]))

    extra = lookup(rows.select(F.col("doc_id").alias("id"), "text_key"), KEY_LIMIT)
    repeated = lookup(rows.filter("not extra").select(F.col("doc_id").alias("id"),
                                                      "text_key"), KEY_LIMIT)
    once = docs.join(extra, among(extra), "left_anti")
    return once.union(docs.join(repeated, among(repeated), "left_semi")
                      .dropDuplicates(["doc_id", "text"]))


def _components(docs: DataFrame, crowd: DataFrame, nodes: DataFrame,
                shingle_words: int, percent: int) -> DataFrame | None:
    """Components (node, root) of the confirmed links; None without links."""
    keys = lookup(nodes.select("text_key").distinct(), KEY_LIMIT)
    texts = stash(docs.join(keys, "text_key", "left_semi")
                  .dropDuplicates(["text_key"]).select("text_key", "text")
                  .join(nodes.select("node", "text_key"), "text_key")
                  .select("node", "text")
                  .mapInArrow(_sketches(shingle_words), "node bigint, text string,"
                              " size bigint, sketch array<bigint>"), "texts")
    links = None
    roots = None
    for step in range(PIVOT_ROUNDS + 1):
        members = crowd
        if roots is not None:
            members = members.join(roots, "node", "left")
        else:
            members = members.withColumn("root", F.lit(None).cast("bigint"))
        members = members.withColumn("root", F.coalesce("root", "node"))
        open_buckets = (members.groupBy("bucket")
                        .agg(F.min("root").alias("low"), F.max("root").alias("high"),
                             F.min_by(F.struct("node", "root"),
                                      F.xxhash64("node", F.lit(step)))
                             .alias("pivot"))
                        .filter("low != high"))
        if step < PIVOT_ROUNDS:
            pairs = (members.join(open_buckets.select("bucket", "pivot"), "bucket")
                     .filter("root != pivot.root")
                     .select(F.col("node").alias("x"), F.col("pivot.node").alias("y")))
            close = _close(_paired(pairs), texts, percent)
        else:
            close = _paired(_remaining_pairs(members, open_buckets, nodes, texts,
                                             shingle_words, percent))
        found = stash(_confirmed(close, texts, shingle_words, percent), "confirmed")
        if not found.take(1):
            continue
        links = found if links is None else links.union(found)
        roots = connected_components(links)
    return roots


def _paired(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with the smaller node first."""
    return pairs.select(F.least("x", "y").alias("a"),
                        F.greatest("x", "y").alias("b")).distinct()


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, shareable shingles and sketches allow the similarity."""
    shared = F.least(f"{a}.shareable", f"{b}.shareable")
    return ((100 * shared
             >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - shared))
            & (sketch_distance(f"{a}.sketch", f"{b}.sketch")
               <= sketch_limit(percent / 100 - SKETCH_SLACK)))


def _explode(shingle_words: int):
    """Task that lists the shingles of (node, text)."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            for low, high, data, offsets in chunks(batch.column("text")):
                hashes, begins = shingle_hashes(*word_hashes(data, offsets),
                                                shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(node[low:high], np.diff(begins))),
                     pa.array(hashes.view(np.int64))], names=["node", "shingle"])
    return explode


def _close(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches are close enough."""
    sketches = texts.select("node", F.struct(
        "size", F.col("size").alias("shareable"), "sketch").alias("own"))
    for end in "ab":
        pairs = pairs.join(sketches.toDF(end, "own_" + end), end)
    return pairs.filter(_may_link("own_a", "own_b", percent)).select("a", "b")


def _remaining_pairs(members: DataFrame, open_buckets: DataFrame, nodes: DataFrame,
                     texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Close pairs (x, y) of a bucket whose nodes lie in different components.

    The largest component of a bucket is not held against itself: every pair
    has at least one node outside it.
    """
    members = stash(members.join(open_buckets.select("bucket"), "bucket"), "open")
    texts = texts.join(members.select("node").distinct(), "node")
    single = (texts.select("node", "text")
              .mapInArrow(_explode(shingle_words), "node bigint, shingle bigint")
              .groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("n"))
              .filter("n = 1").groupBy("node").agg(F.count("*").alias("single")))
    own = texts.join(single, "node", "left").join(nodes, "node").select("node", F.struct(
        "size", (F.col("size") - F.coalesce("single", F.lit(0))).alias("shareable"),
        "sketch", "bands").alias("own"))
    members = members.join(stash(own, "open-nodes"), "node")
    main = (members.groupBy("bucket", "root").count().groupBy("bucket")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main")))
    outside = (members.join(main, "bucket").filter("root != main")
               .select(F.col("bucket").alias("bucket_x"), F.col("node").alias("x"),
                       F.col("root").alias("root_x"),
                       F.col("own").alias("own_x")))
    # A pair that shares several buckets comes from the first of them alone.
    common = F.array_compact(F.zip_with("own_x.bands", "own.bands",
                                        lambda x, y: F.when(x == y, x)))
    return (outside.join(members, (F.col("bucket_x") == F.col("bucket"))
                         & (F.col("root_x") != F.col("root"))
                         & _may_link("own_x", "own", percent)
                         & (common[0] == F.col("bucket")))
            .select("x", F.col("node").alias("y")))


def _confirmed(close: DataFrame, texts: DataFrame, shingle_words: int, percent: int
               ) -> DataFrame:
    """The pairs (a, b) that pass the test on their full shingle sets."""
    for end in "ab":
        close = close.join(texts.select(F.col("node").alias(end),
                                        F.col("text").alias("text_" + end)), end)
    return close.select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(shingle_words, percent), "a bigint, b bigint")


def document_groups(spark: SparkSession, data_dir: str,
                    shingle_words: int = 4) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"),
                           shingle_words)
