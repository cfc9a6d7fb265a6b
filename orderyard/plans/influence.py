"""Rank tweet users by who mentions them.

A user's rank is a small share for everyone plus what the users who mention them
pass on: each user passes 85% of their own rank in equal parts to the users they
mention.  Users who mention nobody pass theirs to everyone alike.  That last part
only scales all ranks, so the iteration leaves it out and the result is scaled to
the sum of one at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators.warehouse import written
from orderyard.plans.tweets import raw_tweets, readable_tweets
from orderyard.session import configure

PASSED_ON = 0.85

# The iteration ends when a step changes no rank by more than this share.  What
# later steps would change adds up to less than seven times as much.
PRECISION = 2e-5

# Steps between two written tables, which bound the work that a lost executor
# costs and the size of the plan.
STEPS_PER_TABLE = 4

MENTION_SCHEMA = ("user struct<screen_name:string>,"
                  " entities struct<user_mentions:array<struct<screen_name:string>>>")


def mentions(raw: DataFrame) -> DataFrame:
    """Who mentions whom (``source``, ``target``), one row per name and mention;
    ``target`` is NULL for a tweet without mentions."""
    tweets = readable_tweets(raw, MENTION_SCHEMA).select(
        F.col("t.user.screen_name").alias("source"),
        F.col("t.entities.user_mentions.screen_name").alias("targets"))
    return tweets.select("source", F.explode_outer("targets").alias("target"))


def mention_rank(pairs: DataFrame) -> DataFrame:
    """Rank all users named in ``pairs`` (source, target).

    A pair counts once however often it occurs, and not if a user mentions
    themselves.  Returns screen_name, mentioned_by and rank.  A user who mentions
    or is mentioned by very many others is many rows in the table of links, which
    are summed before they meet.
    """
    pairs = written(pairs.distinct(), "mentions")
    users = pairs.select(F.explode(F.array("source", "target")).alias("screen_name")) \
        .where("screen_name is not null").distinct()
    links = pairs.where("source != target")
    shares = links.groupBy("source").agg((PASSED_ON / F.count("*")).alias("share"))
    links = written(links.join(shares, "source"), "mention_links")
    known = links.groupBy(F.col("target").alias("screen_name")).agg(
        F.count("*").alias("mentioned_by"))
    users = written(users.join(known, "screen_name", "left")
                    .na.fill(0, ["mentioned_by"]), "users")

    def step(ranks: DataFrame) -> DataFrame:
        passed = links.join(ranks.select(F.col("screen_name").alias("source"), "rank"),
                            "source").groupBy(F.col("target").alias("screen_name")) \
            .agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
        return ranks.select("screen_name", "mentioned_by", F.col("rank").alias("before")) \
            .join(passed, "screen_name", "left") \
            .withColumn("rank", 1 + F.coalesce("passed", F.lit(0.0))).drop("passed")

    # What every rank would be if all were equal.
    ranks = users.withColumn("rank", F.lit(1 / (1 - PASSED_ON)))
    while True:
        for _ in range(STEPS_PER_TABLE):
            ranks = step(ranks)
        ranks = written(ranks, "ranks")
        total, earlier = (x or 1.0 for x in ranks.agg(F.sum("rank"), F.sum("before")).first())
        rank = F.col("rank") / total
        change = ranks.agg(F.max(F.abs(rank / (F.col("before") / earlier) - 1))).first()[0]
        if change is None or change <= PRECISION:
            return ranks.select("screen_name", "mentioned_by", rank.alias("rank"))


def tweet_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every user who wrote a tweet or is mentioned in one."""
    configure(spark)
    return mention_rank(mentions(raw_tweets(spark, data_dir)))
