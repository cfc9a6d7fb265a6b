"""Exact top-k inner-product search with a ball tree in every shard.

Vectors near the same pivot share their shards, which have a bounded size.  Each
shard builds one ball tree: a node has a centre and a radius, and no vector in it
can score higher than ``query . centre + |query| * radius``.  A query visits the
nodes in order of that bound and stops when the bound falls below its k-th best
score so far.

The k-th score is shared: every query first searches its own shard, and the score
it reaches there is the bar for all others.  Only shards whose whole ball can reach
the bar are asked.  Queries stream past the tree of a shard, so neither vectors nor
trees are copied for them, and no task holds all queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderyard.llm.stash import stash
from orderyard.session import read_table

# Vectors in a shard and in a leaf of its tree, balls compared at once, and the
# most pivots, which alone pass through the driver.
SHARD_ROWS = 4_000
LEAF_ROWS = 128
BALLS = 10_000
PIVOTS = 256

HITS = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
ASKED = "row bigint, id bigint, vector array<bigint>, bar double, shard bigint"


class BallTree:
    """Nodes over the rows of an integer matrix; leaves are row ranges."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        centres, self.radii, self.parts = [], [], []
        points = vectors.astype(np.float64)
        waiting = [(0, len(vectors), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            rows = self.order[low:high]
            centre = points[rows].mean(axis=0)
            away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
            node = len(self.radii)
            centres.append(centre)
            self.radii.append(away.max())
            self.parts.append([low, high, []])
            if parent >= 0:
                self.parts[parent][2].append(node)
            if high - low > LEAF_ROWS and away.max() > 0:
                # Split between the farthest point and the one farthest from it.
                one = points[rows[away.argmax()]]
                other = points[rows[((points[rows] - one) ** 2).sum(axis=1).argmax()]]
                middle = (high - low) // 2
                side = np.argpartition(points[rows] @ (other - one), middle)
                self.order[low:high] = rows[side]
                waiting += [(low, low + middle, node), (low + middle, high, node)]
        self.centres = np.array(centres)
        self.radii = np.array(self.radii)
        self.vectors = vectors[self.order]

    def search(self, query: np.ndarray, k: int, bar: float, ids: np.ndarray,
               own: int) -> list[tuple[int, int]]:
        """The best k (score, -id) of at least ``bar``, leaving out row ``own``."""
        length = math.sqrt(float((query.astype(np.float64) ** 2).sum()))
        # A little more than the bound, for rounding.
        bound = (self.centres @ query + length * self.radii) * (1 + 1e-12) + 1e-3
        bound += 1e-9 * length * np.abs(self.centres).max(initial=0)
        best: list[tuple[int, int]] = []
        nodes = [(-bound[0], 0)]
        while nodes and -nodes[0][0] >= bar:
            low, high, inside = self.parts[heapq.heappop(nodes)[1]]
            if inside:
                for node in inside:
                    if bound[node] >= bar:
                        heapq.heappush(nodes, (-bound[node], node))
                continue
            scores = self.vectors[low:high] @ query
            for i in np.flatnonzero(scores >= bar):
                row = self.order[low + i]
                if row == own:
                    continue
                hit = (int(scores[i]), -int(ids[row]))
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
            if len(best) == k:
                bar = max(bar, best[0][0])
        return best


def _stream_past(held: DataFrame, asked: DataFrame, build: Callable,
                 answer: Callable, schema: str) -> DataFrame:
    """``answer(build(held rows), asked rows)`` for all rows of the same key.

    Both sides have key, row, id, vector and bar.  The held rows of a key come
    first, and those that ask follow batch by batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, built = None, [], None
        for batch in batches:
            for name, rows in batch.groupby("key", sort=False):
                if name != key:
                    key, waiting, built = name, [], None
                asking = rows["asks"].to_numpy()
                if not asking.all():
                    waiting.append(rows[~asking])
                if asking.any() and (waiting or built is not None):
                    if built is None:
                        built, waiting = build(pd.concat(waiting)), []
                    yield answer(built, rows[asking])

    columns = ["key", "row", "id", "vector", "bar"]
    both = held.select(*columns, F.lit(False).alias("asks")).union(
        asked.select(*columns, F.lit(True).alias("asks")))
    return (both.repartition("key").sortWithinPartitions("key", "asks")
            .mapInPandas(run, schema))


def _tree(rows: pd.DataFrame) -> tuple:
    places = {row: i for i, row in enumerate(rows["row"])}
    return BallTree(np.stack(rows["vector"].to_numpy())), rows["id"].to_numpy(), places


def _search(k: int):
    def search(shard: tuple, queries: pd.DataFrame) -> pd.DataFrame:
        tree, ids, places = shard
        hits = []
        for row, query_id, vector, bar in zip(queries["row"], queries["id"],
                                              queries["vector"], queries["bar"], strict=True):
            hits += [(row, query_id, -number, score) for score, number in
                     tree.search(vector, k, bar, ids, places.get(row, -1))]
        return pd.DataFrame(hits, columns=["query_row", "query_id", "vec_id", "score"])
    return search


def _ball(rows: pd.DataFrame) -> pd.DataFrame:
    """One ball around a shard: a whole-numbered centre and the radius (bar)."""
    points = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    centre = np.rint(points.mean(axis=0))
    radius = np.sqrt(((points - centre) ** 2).sum(axis=1).max())
    return pd.DataFrame({"shard": rows["shard"].iloc[:1].to_numpy(),
                         "vector": [centre.astype(np.int64)], "bar": [radius]})


def _balls(rows: pd.DataFrame) -> tuple:
    return (rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64),
            rows["bar"].to_numpy())


def _route(balls: tuple, queries: pd.DataFrame) -> pd.DataFrame:
    """The shards whose ball can reach the bar of each query."""
    shards, centres, radii = balls
    sizes = np.sqrt((centres ** 2).sum(axis=1))
    chosen = []
    for i, (vector, bar) in enumerate(zip(queries["vector"], queries["bar"], strict=True)):
        length = math.sqrt(float((vector.astype(np.float64) ** 2).sum()))
        # A little more than the bound, for rounding.
        bound = centres @ vector + length * (radii + 1e-9 * (radii + sizes)) + 1e-3
        chosen += [(i, shard) for shard in shards[bound >= bar]]
    place = np.array([i for i, _ in chosen], np.int64)
    return (queries.iloc[place][["row", "id", "vector", "bar"]]
            .assign(shard=np.array([shard for _, shard in chosen], np.int64)))


def _nearest_pivot(pivots: list[np.ndarray]):
    """Number of the nearest pivot of a vector's own length, 0 without one."""
    def nearest(vectors: pd.Series) -> pd.Series:
        cells = np.zeros(len(vectors), np.int64)
        lengths = vectors.map(len).to_numpy()
        for length in {len(p) for p in pivots}:
            numbers = np.array([i for i, p in enumerate(pivots) if len(p) == length])
            centres = np.stack([pivots[i] for i in numbers]).astype(np.float64)
            rows = np.flatnonzero(lengths == length)
            if len(rows):
                points = np.stack(vectors.iloc[rows].to_numpy()).astype(np.float64)
                away = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
                cells[rows] = numbers[away.argmin(axis=1)]
        return pd.Series(cells)
    return F.pandas_udf(nearest, "bigint")


def in_shards(table: DataFrame) -> DataFrame:
    """Add length and shard, a number that vectors of one length share if they are
    near the same pivot.  A crowded pivot gets several shards."""
    wanted = min(PIVOTS, math.ceil(table.count() / SHARD_ROWS))
    pivots = [np.array(r.vector) for r in table.orderBy(F.xxhash64("row")).limit(wanted)
              .select("vector").collect()]
    table = table.select("*", F.size("vector").cast("bigint").alias("length"),
                         _nearest_pivot(pivots)("vector").alias("cell"))
    parts = table.groupBy("length", "cell").agg(
        F.ceil(F.count("*") / SHARD_ROWS).alias("parts"))
    # Length, pivot and part in 31, 8 and 24 bits.
    shard = (F.col("length") * 2**32 + F.col("cell") * 2**24
             + F.pmod(F.xxhash64("row"), F.col("parts")))
    return table.join(parts, ["length", "cell"]).select(
        "row", F.col("vec_id").alias("id"), "vector", "length", shard.alias("shard"))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows row, vec_id, vector: each component as floor(scale * x).

    Rows with a null vec_id, a null or empty vector, or a null or non-finite
    component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                          & finite).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        .alias("vector"))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10,
                       scale: int = 1024) -> DataFrame:
    """The k rows with the largest inner product for every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Returns query_id, rank from 1, vec_id and score, an exact
    integer; ties go to the smaller vec_id.  A query row isn't its own
    candidate, but another row with the same id or the same vector is one.
    Only vectors of the query's own length are compared with it.
    """
    table = stash(in_shards(stash(whole_vectors(vectors, scale), "vectors")), "shards")
    queries = table.withColumnRenamed("id", "vec_id").filter(is_query) \
        .withColumnRenamed("vec_id", "id")

    def key(*parts: Column | str) -> Column:
        return F.concat_ws("/", *parts).alias("key")

    def searched(asked: DataFrame) -> DataFrame:
        held = table.select("*", key("shard"), F.lit(None).cast("double").alias("bar"))
        return _stream_past(held, asked.withColumn("key", key("shard")),
                            _tree, _search(k), HITS)

    # First every query's own shard, then those that can beat the score it reached.
    first = stash(searched(queries.withColumn("bar", F.lit(float("-inf")))), "hits")
    # One step below the score, which a double may have rounded up.
    reached = F.min("score").cast("double")
    bars = first.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count("*") == k, reached - F.abs(reached) * 1e-15).alias("bar"))
    asked = queries.join(bars, "row", "left").withColumnRenamed("shard", "home") \
        .fillna(float("-inf"), "bar")

    balls = stash(table.groupBy("length", "shard").applyInPandas(
        _ball, "shard bigint, vector array<bigint>, bar double"), "balls")
    blocks = math.ceil(balls.count() / BALLS)
    # Copies of the balls let several tasks route queries.
    lanes = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.size("vector")
    held = balls.select(
        F.lit(None).cast("bigint").alias("row"), F.col("shard").alias("id"), "vector", "bar",
        F.pmod(F.xxhash64("shard"), F.lit(max(blocks, 1))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")) \
        .withColumn("key", key(length, "block", "lane"))
    routed = _stream_past(
        held, asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
        .withColumn("key", key(length, "block", F.pmod(F.xxhash64("row"), F.lit(lanes)))),
        _balls, _route, ASKED)
    rest = searched(routed.join(asked.select("row", F.col("home").alias("shard")),
                                ["row", "shard"], "left_anti"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best partners of every embedding whose id is divisible by 100."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"),
                              "vec_id % 100 = 0")
