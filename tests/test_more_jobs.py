"""Jobs checked against SQL on a projection, or against a brute-force
version in Python."""

from __future__ import annotations

from urllib.parse import urlsplit

import pytest

from orderyard.plans import employees, tweets
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def test_hourly_tweets_keep_every_readable_record(spark, sf_dir):
    df = tweets.tweets_hourly_parquet(spark, sf_dir)
    got = df.selectExpr("year", "month", "day", "hour", "id",
                        "user.screen_name")
    assert_same_rows(spark_rows(got), duckdb_rows(tweets.TWEET_ROWS_SQL,
                                                  sf_dir))


def brute_force_parts(url):
    """Host, path and query by a plain split; invalid URLs give NULLs."""
    if url is None or " " in url:
        return None, None, None
    parts = urlsplit(url)
    return (parts.hostname or None, parts.path or None, parts.query or None)


def test_url_parts_match_a_plain_split(spark, sf_dir):
    rows = tweets.tweet_url_parts(spark, sf_dir).collect()
    assert rows
    for row in rows:
        assert (row.host, row.path, row.query) == brute_force_parts(row.url)
