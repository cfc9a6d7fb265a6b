"""Remove passages that an earlier document already contains.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id.  Such strings are found by comparing fingerprints,
64-bit hashes, without a suffix order or common prefixes:

* Only samples are carried.  The sample of a position is the start of the
  smallest ``sample``-byte string (by hash) among those that begin in its next
  ``width - sample + 1`` places, so equal strings have equal samples and only
  about one position in fifteen is carried.  Each carries a hash of its first
  bytes and a hash of the whole stretch of text that depends on it.
* Spark's external sort brings equal samples together, and one pass compares
  neighbours: a stretch that is equal as a whole settles every string in it.
* Stretches that share a sample but differ further out, at the edges of repeated
  passages, are settled by sorting the hashes of their ``width``-byte strings.

Memory is bounded by an Arrow batch however often a passage repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm.stash import lookup, stash
from orderyard.llm.textbytes import RangeHash, chunks
from orderyard.session import read_table

WIDTH = 50
SAMPLE = 22

# Rows of (doc_id, few runs) that may be sent to every task.
LOOKUP_ROWS = 500_000

# A stretch is packed into one number: version, start byte and count of
# window starts.
START, COUNT = 1 << 8, (1 << 8) - 1
VERSION = 1 << 48

STRETCHES = "doc_id bigint, at bigint, open boolean"


def _spread(offsets: np.ndarray, size: int) -> np.ndarray:
    """The text that every byte belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:size]


def sample_suffixes(data: np.ndarray, offsets: np.ndarray, width: int,
                    sample: int) -> tuple[np.ndarray, ...]:
    """The sample suffixes of a run of texts and what depends on each.

    Returns sample key, stretch key, text, first window start within the text
    and number of window starts.
    """
    sums = RangeHash(data)
    keys = sums.sliding(sample)
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return keys[:0], keys[:0], none, none, none
    # The low bits hold the place, so the minimum is the leftmost smallest.
    bits = np.uint64(len(data).bit_length())
    low = ((keys >> bits) << bits) | np.arange(len(keys), dtype=np.uint64)
    reach, step = width - sample + 1, 1
    while 2 * step <= reach:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if reach > step:
        low = np.minimum(low[:step - reach], low[reach - step:])
    place = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = _spread(offsets, len(place))
    whole = np.arange(len(place)) + width <= offsets[1:][text]
    change = np.ones(len(place) + 1, bool)
    change[1:-1] = ((place[1:] != place[:-1]) | ~whole[1:] | ~whole[:-1])
    first = np.flatnonzero(whole & change[:-1])
    last = np.flatnonzero(whole & change[1:])
    return (keys[place[first]], sums.of(first, last + width), text[first],
            first - offsets[text[first]], last - first + 1)


def _samples(width: int, sample: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column("doc_id").to_numpy()
            version = batch.column("version").to_numpy()
            for low, _, data, offsets in chunks(batch.column("text")):
                key, stretch, text, start, count = sample_suffixes(
                    data, offsets, width, sample)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key.view(np.int64)),
                    pa.array(stretch.view(np.int64)),
                    pa.array(doc_id[low + text]),
                    pa.array(version[low + text] * VERSION + start * START
                             + count)],
                    names=["key", "stretch", "doc_id", "at"])
    return emit


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes (key, stretch, doc_id, at) with their neighbours.

    Rows whose stretch occurs in an earlier document come out settled.  Other
    rows come out open if their sample also occurs with another stretch.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, stretch, doc_id, at = (c.to_numpy() for c in batch.columns)
        n = len(key)
        new_key, new_run = np.ones(n, bool), np.ones(n, bool)
        new_key[1:] = key[1:] != key[:-1]
        new_run[1:] = new_key[1:] | (stretch[1:] != stretch[:-1])
        begins = np.flatnonzero(new_run)
        owner = doc_id[begins]
        if last is not None and last[:2] == (key[0], stretch[0]):
            owner[0] = last[2]
        run = np.cumsum(new_run) - 1
        settled = doc_id > owner[run]
        groups = np.flatnonzero(new_key)
        mixed = np.add.reduceat(new_run.astype(np.int64), groups) > 1
        mixed &= (np.minimum.reduceat(doc_id, groups)
                  < np.maximum.reduceat(doc_id, groups))
        # A group cut by the edge of a batch may be mixed beyond it.
        mixed[0] |= last is not None and last[0] == key[0]
        mixed[-1] = True
        is_open = mixed[np.cumsum(new_key) - 1] & ~settled
        last = (key[-1], stretch[-1], owner[-1])
        keep = settled | is_open
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[keep]), pa.array(at[keep]), pa.array(is_open[keep])],
            names=["doc_id", "at", "open"])


def _windows(width: int):
    """Every suffix of the open stretches, as a sample of its own."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column("doc_id").to_numpy()
            version = batch.column("version").to_numpy()
            lists = batch.column("stretches")
            for low, high, data, offsets in chunks(batch.column("text")):
                part = lists.slice(low, high - low)
                at = part.flatten().to_numpy()
                text = np.repeat(np.arange(high - low),
                                 part.value_lengths().to_numpy())
                count = at & COUNT
                text = np.repeat(text, count)
                start = (np.repeat(at % VERSION // START, count)
                         + np.arange(len(text))
                         - np.repeat(np.cumsum(count) - count, count))
                begin = offsets[text] + start
                key = RangeHash(data).of(begin, begin + width).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), pa.array(doc_id[low + text]),
                    pa.array(version[low + text] * VERSION + start * START + 1)],
                    names=["key", "doc_id", "at"])
    return emit


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes (key, doc_id, at), those an earlier document has."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc_id, at = (c.to_numpy() for c in batch.columns)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        owner = doc_id[np.flatnonzero(new)]
        if last is not None and last[0] == key[0]:
            owner[0] = last[1]
        later = doc_id > owner[np.cumsum(new) - 1]
        last = (key[-1], owner[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id[later]), pa.array(at[later])],
            names=["doc_id", "at"])


def _runs(width: int):
    """Merge the stretches of each document into maximal runs of bytes."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for stretches in batch.column("stretches"):
                at = np.sort(stretches.values.to_numpy())
                start = at % VERSION // START
                reach = np.maximum.accumulate(start + (at & COUNT) - 1 + width)
                cut = np.flatnonzero(start[1:] > reach[:-1])
                runs.append(np.stack([start[np.r_[0, cut + 1]],
                                      reach[np.r_[cut, len(at) - 1]]], 1).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"),
                 pa.array(runs, pa.list_(pa.int64()))],
                names=["doc_id", "version", "runs"])
    return merge


def _cut(width: int):
    """Cut the runs out of every text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = batch.column("copied").to_pylist()
            lists = batch.column("runs")
            size, kept, runs = [], [], []
            for low, high, data, offsets in chunks(batch.column("text")):
                for i in range(low, high):
                    text = data[offsets[i - low]:offsets[i - low + 1]]
                    own = lists[i].values
                    own = [] if own is None else own.to_pylist()
                    if copied[i] and len(text) >= width:
                        own = [0, len(text)]
                    edges = [0, *own, len(text)]
                    size.append(len(text))
                    kept.append(b"".join(text[a:b].tobytes() for a, b in
                                         zip(edges[::2], edges[1::2], strict=True)))
                    runs.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()),
                 pa.array(runs, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "runs", "kept"])
    return cut


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH,
                             sample: int = SAMPLE) -> DataFrame:
    """Cut every passage that repeats one of a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are not read.  Returns doc_id,
    n_bytes, runs (start and end of each removed run, flat) and kept (the
    remaining bytes) for every row.  Strings are judged on the input, not on
    what is left of it.  A null text counts as empty.  Rows that repeat a
    doc_id don't affect each other, and a document without an id neither loses
    anything nor takes anything from others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.xxhash64("text").alias("text_key"))
    docs = _marked(docs)
    live = docs.filter("doc_id is not null and not copied").select(
        "doc_id", "version", "text")

    suffixes = (live.mapInArrow(_samples(width, sample),
                                "key bigint, stretch bigint, doc_id bigint, at bigint")
                .repartition("key").sortWithinPartitions("key", "stretch", "doc_id"))
    found = stash(suffixes.mapInArrow(_neighbours, STRETCHES), "stretches")

    edges = lookup(stash(_by_document(found.filter("open")), "edges"), LOOKUP_ROWS)
    later = stash(live.join(edges, ["doc_id", "version"])
                  .select("doc_id", "version", "text", "stretches")
                  .mapInArrow(_windows(width), "key bigint, doc_id bigint, at bigint")
                  .repartition("key").sortWithinPartitions("key", "doc_id")
                  .mapInArrow(_later, "doc_id bigint, at bigint"), "windows")

    runs = stash(_by_document(found.filter("not open").select("doc_id", "at")
                              .union(later))
                 .mapInArrow(_runs(width), "doc_id bigint, version bigint,"
                                           " runs array<bigint>"), "runs")
    return (docs.join(lookup(runs, LOOKUP_ROWS), ["doc_id", "version"], "left")
            .select("doc_id", "copied", "text", "runs")
            .mapInArrow(_cut(width), "doc_id bigint, n_bytes bigint,"
                                     " runs array<bigint>, kept binary"))


def _marked(docs: DataFrame) -> DataFrame:
    """Add copied (an earlier document has the same text) and version.

    Documents are told apart by doc_id; where one id has several texts, these
    are numbered.
    """
    keys = stash(docs.select("doc_id", "text_key").filter("doc_id is not null")
                 .distinct(), "texts")
    first = keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id"),
                                         F.count("*").alias("n")).filter("n > 1")
    several = (keys.groupBy("doc_id").agg(F.sort_array(F.collect_set("text_key"))
                                          .alias("texts")).filter("size(texts) > 1"))
    special = (keys.join(first, "text_key", "left").join(several, "doc_id", "left")
               .select("doc_id", "text_key",
                       F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
                       .alias("copied"),
                       F.coalesce(F.array_position("texts", F.col("text_key")),
                                  F.lit(0)).cast("bigint").alias("version"))
               .filter("copied or version > 0"))
    return (docs.join(lookup(stash(special, "special"), LOOKUP_ROWS),
                      ["doc_id", "text_key"], "left")
            .select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"),
                    F.coalesce("version", F.lit(0)).cast("bigint").alias("version")))


def _by_document(stretches: DataFrame) -> DataFrame:
    return (stretches.groupBy("doc_id", F.expr(f"at div {VERSION}L").alias("version"))
            .agg(F.collect_list("at").alias("stretches")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.expr("size(runs) div 2").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
