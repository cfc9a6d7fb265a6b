"""Cogroup as a join of two grouped sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str, left_name: str, right_name: str) -> DataFrame:
    """Per key found on either side, the sorted value lists of both sides.

    Each side is grouped by the key first (a partial aggregate before the
    shuffle), then the two grouped sides are joined with a full outer join.
    A side without the key gives an empty list, never NULL.  A NULL key is a
    key of its own, matched null-safely.
    """
    lg = left.groupBy(key).agg(
        F.sort_array(F.collect_list(left_value)).alias(left_name))
    rg = right.groupBy(key).agg(
        F.sort_array(F.collect_list(right_value)).alias(right_name))
    joined = lg.alias("l").join(
        rg.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    empty: Column = F.array().cast("array<string>")
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(f"l.{left_name}"), empty).alias(left_name),
        F.coalesce(F.col(f"r.{right_name}"), empty).alias(right_name),
    )
