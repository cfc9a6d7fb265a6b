"""Rank all documents for given items by the terms they share.

The index lists, for every block of documents and every term of an item, the
documents that have the term and what it adds to their scores.  Terms belong to
owners by how common they are, rare terms first.  Items travel in bundles: a
bundle visits one owner after the other, in every block, and carries the scores
that its items' documents have so far.  Each owner adds the shares of its own
terms, all in integers, and the highest scores are picked at the end.

An owner drops a document from the bundle when even the largest shares of all
owners to come can't lift it to the score that enough documents already have, so
the common terms meet few documents and the result stays exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.llm import hash_filter
from orderyard.llm.stash import stash
from orderyard.llm.textbytes import chunks, word_hashes
from orderyard.session import read_table

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
GAPS = np.zeros(256, bool)
GAPS[:128] = [not chr(c).isalnum() for c in range(128)]

# An owner has the terms that at most this share of the documents has; the last
# owner has all others.
OWNERS = (1 / 50, 1 / 5)

# Items of a bundle.  With a block of 10,000 documents, the most that Spark hands
# over at once, their scores take 10 MB.
BUNDLE_ITEMS = 128

BLOCK_BITS = 24

BUNDLES = "block bigint, bundle int, item_id {item}, docs binary, scores binary, best array<bigint>"


def _numbers(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """One binary value for each run of numbers."""
    ends = np.append(begins, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.diff(word_hashes(data, offsets, GAPS)[1])
                   for _, _, data, offsets in chunks(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([sum(int((n > 0).sum()) for n in lengths)]),
             pa.array([sum(int(n.sum()) for n in lengths)])], names=["docs", "terms"])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in chunks(batch.column("text")):
            terms, begins = word_hashes(data, offsets, GAPS)
            owner = np.repeat(np.arange(low, high), np.diff(begins))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner)), pa.array(terms.view(np.int64))],
                names=["item_id", "term"])


def _index(wanted, docs: int, terms: int, schema: list[str]
           ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Postings of each block of documents, and one row with the block's ids.

    Documents are numbered within the block by ascending id.
    """
    def postings(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Term, row and share of every wanted term of a document."""
        for low, _, data, offsets in chunks(column):
            hashes, begins = word_hashes(data, offsets, GAPS)
            length = np.diff(begins)
            row = np.repeat(np.arange(len(length)), length)
            keep = hash_filter.may_hold(wanted.value, hashes)
            hashes, row = hashes[keep], row[keep]
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            new = np.ones(len(row), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(row)))
            row = row[first]
            size = 50 + 50 * length[row] * docs // terms
            yield (hashes[first], row + low,
                   (1_000_000_000 * times // (1000 * times + 20 * size)).astype(np.int32))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << BLOCK_BITS
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id")
            by_id = pc.sort_indices(ids)
            number = np.empty(len(ids), np.int32)
            number[by_id.to_numpy()] = np.arange(len(ids))
            term, row, share = map(np.concatenate,
                                   zip(*postings(batch.column("text")), strict=True))
            order = np.lexsort((number[row], term))
            term, doc, share = term[order], number[row][order], share[order]
            found, begins, n = np.unique(term, return_index=True, return_counts=True)
            size = len(found)
            columns = {
                "block": pa.array([block] * (size + 1)),
                "term": pa.array(found.view(np.int64)),
                "n_docs": pa.array(n, pa.int64()),
                "top": pa.array(np.maximum.reduceat(share, begins) if size else [], pa.int64()),
                "docs": _numbers(doc, begins), "shares": _numbers(share, begins)}
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(by_id))
            filled = [columns[name] for name in schema if name in columns]
            yield pa.RecordBatch.from_arrays(
                [filled[0], *(pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in filled[1:]),
                 pa.concat_arrays([pa.nulls(size, ids.type), ids])], names=schema)
            block += 1
    return index


def _highest(docs: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, equal ones by ascending document."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((docs[places], -scores[places]))[:count]]


def _visit(count: int, last: bool) -> Callable[..., pa.Table]:
    """What an owner does to one bundle in one block.

    ``carried`` has the bundle's documents and scores by item; ``owned`` has the
    owner's postings with the items that ask for each.  The last owner keeps
    only the highest scores.
    """
    def visit(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        before = [(row["item_id"], np.frombuffer(row["docs"], np.int32),
                   np.frombuffer(row["scores"], np.int64)) for row in carried.to_pylist()]
        added = [(row["items"], np.frombuffer(row["docs"], np.int32),
                  np.frombuffer(row["shares"], np.int32) * np.int64(row["weight"]))
                 for row in owned.to_pylist()]
        size = 1 + max(int(docs[-1]) for _, docs, _ in [*before, *added])
        totals, bounds = {}, {}
        for item, docs, scores in before:
            totals[item] = np.zeros(size, np.int64)
            totals[item][docs] = scores
        for items, docs, shares in added:
            for item in items:
                if item["item_id"] not in totals:
                    totals[item["item_id"]] = np.zeros(size, np.int64)
                totals[item["item_id"]][docs] += shares
                bounds[item["item_id"]] = item["least"], item["rest"]
        out = []
        for item, total in totals.items():
            least, rest = bounds.get(item, (0, 0))
            docs = np.flatnonzero(total)
            scores = total[docs]
            best = _highest(docs, scores, count)
            if last:
                docs, scores = docs[best], scores[best]
            elif item in bounds:
                if len(best) == count:
                    least = max(least, int(scores[best[-1]]))
                keep = scores >= least - rest
                best = scores[best]
                docs, scores = docs[keep], scores[keep]
            else:
                best = scores[best]
            if len(docs):
                out.append((item, docs.astype(np.int32).tobytes(), scores.tobytes(),
                            None if last else best.tolist()))
        names = ["item_id", "docs", "scores", "best"]
        types = [carried.schema.field("item_id").type, pa.binary(), pa.binary(),
                 pa.list_(pa.int64())]
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]
        return pa.table([pa.array([key[0].as_py()] * len(out), pa.int64()),
                         pa.array([key[1].as_py()] * len(out), pa.int32()), *columns],
                        names=["block", "bundle", *names])
    return visit


def search(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` highest-scoring documents of each item, or all if fewer.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Returns
    item_id, rank, doc_id and score for scores above 0; equal scores rank by
    ascending doc_id.  A null text has no terms.  Every row of ``docs`` is a
    document of its own, also if its id is repeated, or null, which ranks after
    others of equal score.  Rows of ``items`` with the same id are one item with
    the terms of all; rows without an id are passed over.
    """
    spark = docs.sparkSession
    docs, kind = docs.select("doc_id", "text"), docs.schema["doc_id"].dataType.simpleString()
    item = items.schema["item_id"].dataType.simpleString()
    asked = stash(items.select("item_id", "text").filter("item_id is not null")
                  .mapInArrow(_item_terms, f"item_id {item}, term bigint").distinct(), "asked")
    n_docs, n_terms = (int(x or 0) for x in docs.select("text").mapInArrow(
        _count, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first())
    wanted = spark.sparkContext.broadcast(hash_filter.build(asked.select("term").distinct()))
    schema = {"block": "bigint", "term": "bigint", "n_docs": "bigint", "top": "bigint",
              "docs": "binary", "shares": "binary", "doc_ids": f"array<{kind}>"}
    index = stash(docs.mapInArrow(_index(wanted, n_docs, max(n_terms, 1), list(schema)),
                                  ", ".join(map(" ".join, schema.items()))), "index")
    postings = index.filter("term is not null").drop("doc_ids")

    held = F.col("n_docs") / max(n_docs, 1)
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("n_docs") + 1)))
    terms = (postings.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.max("top").alias("top"))
             .select("term", weight.alias("weight"), (weight * F.col("top")).alias("most"),
                     sum((held > share).cast("int") for share in OWNERS).alias("owner")))
    bundles = max(1, math.ceil(asked.select("item_id").distinct().count() / BUNDLE_ITEMS))
    asked = stash(asked.join(terms, "term").withColumn(
        "bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int")), "asked-terms")

    layout = BUNDLES.format(item=item)
    carried = spark.createDataFrame([], layout)
    least = asked.select("item_id", F.lit(0).cast("bigint").alias("least")).distinct()
    for owner in range(len(OWNERS) + 1):
        rest = asked.groupBy("item_id").agg(
            F.sum(F.when(F.col("owner") > owner, F.col("most")).otherwise(0)).alias("rest"))
        owned = (asked.filter(F.col("owner") == owner).join(rest, "item_id")
                 .join(least, "item_id", "left")
                 .groupBy("bundle", "term", "weight").agg(F.collect_list(F.struct(
                     "item_id", F.coalesce("least", F.lit(0)).alias("least"), "rest"))
                     .alias("items")))
        owned = postings.join(owned, "term").select(
            "block", "bundle", "weight", "docs", "shares", "items")
        carried = stash(carried.groupBy("block", "bundle").cogroup(
            owned.groupBy("block", "bundle")).applyInArrow(
                _visit(count, owner == len(OWNERS)), layout), "bundles")
        reached = carried.select("item_id", F.explode("best").alias("score"))
        highest = Window.partitionBy("item_id").orderBy(F.desc("score"))
        least = (reached.withColumn("place", F.row_number().over(highest))
                 .filter(F.col("place") <= count).groupBy("item_id")
                 .agg(F.when(F.count("*") == count, F.min("score")).otherwise(0).alias("least")))

    ids = index.filter("term is null").select("block", F.posexplode("doc_ids").alias("doc", "doc_id"))
    found = carried.mapInArrow(_unpack, f"block bigint, doc int, item_id {item}, score bigint")
    order = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id"), "block", "doc")
    return (found.join(ids, ["block", "doc"]).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score"))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and score of a bundle's items."""
    for batch in batches:
        for row in batch.to_pylist():
            docs, scores = (np.frombuffer(row["docs"], np.int32),
                            np.frombuffer(row["scores"], np.int64))
            kind = batch.schema.field("item_id").type
            yield pa.RecordBatch.from_arrays([
                pa.array([row["block"]] * len(docs), pa.int64()), pa.array(docs),
                pa.array([row["item_id"]] * len(docs), kind), pa.array(scores)],
                names=["block", "doc", "item_id", "score"])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that come closest to each item of the benchmark."""
    return search(read_table(spark, data_dir, "documents"),
                  read_table(spark, data_dir, "benchmark"))
