"""Put documents into shards of near-equal bytes with a histogram sort.

Documents are ordered by a key that spreads evenly: a hash of the text, then a
hash of the row.  A splitter between two shards starts as a range of possible
keys.  Every round counts the exact bytes below evenly placed probe keys in
all open ranges, across all partitions at once, and keeps the part in which
the target lies.  When a probe comes close enough to the target it becomes the
splitter.  Only then do the documents move, once, to their shards.

Copies of one text are neighbours in this order.  They share a shard unless
their group is too large for the tolerance; then the hash of the row splits it.
"""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.llm.stash import stash
from orderyard.session import read_table

# Hexadecimal digits of the key, the digits of the text's hash first.
TEXT_DIGITS, ROW_DIGITS = 12, 16
# Digits by which a round refines every open range: 256 probes each.
FIRST_DIGITS, STEP_DIGITS = 3, 2

# Rows of one shard that are numbered together.
ROWS_PER_PIECE = 200_000


def sort_key() -> Column:
    """Key of a row with doc_id and text, as hexadecimal digits."""
    def digits(hashed: Column, count: int) -> Column:
        return F.lpad(F.lower(F.hex(hashed)), 16, "0").substr(1, count)
    return F.concat(digits(F.xxhash64("text"), TEXT_DIGITS),
                    digits(F.xxhash64("doc_id", "text", F.lit(1)), ROW_DIGITS))


def find_splitters(sized: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which shards 1, 2, ... begin, from a table of (key, size).

    A splitter misses its exact place by at most ``tolerance`` of a shard, or
    by half of the row on which the place falls.  The driver sees the bytes
    of at most 256 probes for each splitter and round.
    """
    depth = FIRST_DIGITS
    cells = _bytes_by_prefix(sized, depth)
    total = sum(size for _, size in cells)
    targets = [total * i / shards for i in range(1, shards)]
    slack = total / shards * tolerance
    found: dict[int, str] = {}
    # For each open target: the prefix it lies in and the bytes below that.
    open_at = {i: ("", 0) for i in range(shards - 1)}
    while True:
        # Exact bytes below every probe, within each open range.
        below: dict[str, list[tuple[int, str, int]]] = {}
        for prefix in {prefix for prefix, _ in open_at.values()}:
            under, edges = 0, []
            for key, size in cells:
                if key.startswith(prefix):
                    edges.append((under, key, size))
                    under += size
            below[prefix] = edges
        narrower = {}
        for i, (prefix, base) in open_at.items():
            edges, target = below[prefix], targets[i] - base
            k = max(0, bisect_left(edges, (target,)) - 1)
            under, key, size = edges[k]
            before, after = target - under, under + size - target
            last = depth >= TEXT_DIGITS + ROW_DIGITS
            if min(before, after) <= slack or last:
                # "g" follows every hexadecimal digit: just after the cell.
                found[i] = key if before <= after else key + "g"
            else:
                narrower[i] = (key, base + under)
        if not narrower:
            return [found[i] for i in range(shards - 1)]
        open_at = narrower
        depth = min(depth + STEP_DIGITS, TEXT_DIGITS + ROW_DIGITS)
        cells = _bytes_by_prefix(
            sized.filter(F.substring("key", 1, len(next(iter(open_at.values()))[0]))
                         .isin(*{prefix for prefix, _ in open_at.values()})), depth)


def _bytes_by_prefix(sized: DataFrame, digits: int) -> list[tuple[str, int]]:
    rows = (sized.groupBy(F.substring("key", 1, digits).alias("prefix"))
            .agg(F.sum("size").alias("size")).collect())
    return sorted((row.prefix, row["size"]) for row in rows)


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 16,
                   tolerance: float = 0.005) -> DataFrame:
    """Add size, shard and slot to every row of ``docs``.

    The size is the text's length in UTF-8 bytes plus ``overhead``; a null
    text has the overhead alone.  Slots number the rows of each shard from 0
    without gaps.  Rows equal in doc_id and text stay in one shard.  Columns
    called size, shard or slot in the input are replaced; others are kept.  An
    empty input gives no rows.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("bigint")
    sized = stash(docs.select(sort_key().alias("key"), size.alias("size")), "sizes")
    rows = sized.count()
    splitters = find_splitters(sized, shards, tolerance) if rows else []
    key = F.col("__key")
    shard = sum((F.when(key >= splitter, 1).otherwise(0) for splitter in splitters),
                F.lit(0))
    # A large shard is numbered in pieces, each from where the last one ends.
    pieces = math.ceil(rows / shards / ROWS_PER_PIECE) or 1
    piece = F.pmod(F.xxhash64("__key"), F.lit(pieces))

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", shard.cast("int")).withColumn("__piece", piece)

    ends = (placed(sized.select(F.col("key").alias("__key")))
            .groupBy("shard", "__piece").count())
    ends = ends.select("shard", "__piece", (F.sum("count").over(
        Window.partitionBy("shard").orderBy("__piece")) - F.col("count"))
        .alias("__begin"))
    numbered = placed(docs.withColumn("size", size).withColumn("__key", sort_key()))
    numbered = numbered.withColumn("__row", F.row_number().over(
        Window.partitionBy("shard", "__piece").orderBy("__key")))
    return (numbered.join(ends, ["shard", "__piece"])
            .withColumn("slot", (F.col("__begin") + F.col("__row") - 1).cast("bigint"))
            .select(*[c for c in docs.columns if c not in ("size", "shard", "slot")],
                    "size", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with near-equal bytes per shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
