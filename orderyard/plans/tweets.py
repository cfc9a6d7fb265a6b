"""Tweet analytics over raw JSON records landed by hour.

Records are parsed with ``from_json`` under an explicit schema (never by
splitting text), with a corrupt-record column so that truncated or otherwise
unreadable records are recognised and set aside instead of yielding partial
values.  Reports that need only a few fields parse with a pruned schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.functions.parsing import keep_flagged
from orderyard.session import configure, new_folder, read_table

TWEET_SCHEMA = (
    "id bigint, created_at string, source string, favorited boolean,"
    " retweet_count int, text string,"
    " user struct<screen_name:string,name:string,friends_count:int,"
    "followers_count:int,statuses_count:int,verified:boolean,utc_offset:int,"
    "time_zone:string>,"
    " entities struct<urls:array<struct<expanded_url:string>>,"
    "user_mentions:array<struct<screen_name:string,name:string>>,"
    "hashtags:array<struct<text:string>>>,"
    " retweeted_status struct<text:string,user:struct<screen_name:string,"
    "name:string>>,"
    " in_reply_to_screen_name string")
TWEET_FIELDS = ["id", "created_at", "source", "favorited", "retweet_count",
                "text", "user", "entities", "retweeted_status",
                "in_reply_to_screen_name"]
LANDING_KEYS = ["year", "month", "day", "hour"]
CORRUPT = "_corrupt_record"


def raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def parse_tweets(raw: DataFrame, schema: str = TWEET_SCHEMA,
                 keep: list[str] | None = None) -> DataFrame:
    """Parse the ``json`` column; adds ``t`` (the struct) and ``readable``.

    A record is readable when it is one complete JSON object.  A field whose
    value doesn't fit ``schema`` is NULL; the others keep their values.
    """
    keep = list(keep or [])
    parsed = raw.select(*keep, "json", F.from_json(
        "json", f"{schema}, {CORRUPT} string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
        .alias("t"))
    # Parsers stop at the end of the first object.  As the only element of an
    # array, the text must be one object to its end.
    whole = F.try_parse_json(F.concat(F.lit("["), "json", F.lit("]")))
    alone = whole.isNotNull() & F.try_variant_get(whole, "$[1]", "string").isNull()
    return parsed.withColumn(
        "readable", F.coalesce(
            F.col("json").rlike(r"(?s)^\s*\{.*\}\s*$")
            & F.when(alone, True)
            # Neither parse takes an object that names a key twice.
            .when(F.try_parse_json("json").isNotNull(), False)
            .otherwise(F.col(f"t.{CORRUPT}").isNull()), F.lit(False)))


def readable_tweets(raw: DataFrame, schema: str = TWEET_SCHEMA,
                    keep: list[str] | None = None) -> DataFrame:
    """Readable records only, each JSON text parsed once."""
    return keep_flagged(parse_tweets(raw, schema, keep), "readable")


def tweets_hourly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tweets as typed nested Snappy Parquet partitioned by landing
    year, month, day and hour; unreadable records are quarantined with
    their partition."""
    configure(spark)
    parsed = parse_tweets(raw_tweets(spark, data_dir), keep=LANDING_KEYS)
    out = new_folder(spark, "tweets_parquet")
    quarantine = new_folder(spark, "tweets_quarantine")
    keep_flagged(parsed, "readable").select(
        *LANDING_KEYS, *[F.col(f"t.{c}").alias(c) for c in TWEET_FIELDS]) \
        .hint("rebalance", *LANDING_KEYS) \
        .write.mode("overwrite").option("compression", "snappy") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*LANDING_KEYS).parquet(out)
    keep_flagged(parsed, "readable", keep_flag=False) \
        .select(*LANDING_KEYS, "json") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*LANDING_KEYS).parquet(quarantine)
    schema = ", ".join(f"{k} int" for k in LANDING_KEYS) + ", " + TWEET_SCHEMA
    return spark.read.schema(schema).parquet(out).select(
        *LANDING_KEYS, *TWEET_FIELDS)


HASHTAG_SCHEMA = "entities struct<hashtags:array<struct<text:string>>>"


def top_k(counts: DataFrame, n: int, count_col: str = "cnt",
          key_col: str = "tag") -> DataFrame:
    """The ``n`` rows with the greatest count; ties go to the greater key.

    ``orderBy(...).limit(n)`` plans as a take-ordered (each task keeps its
    own top ``n``, then one merge), not a full sort.
    """
    return counts.orderBy(F.desc(count_col), F.desc(key_col)).limit(n)


def hashtag_counts(raw: DataFrame, first_only: bool = False) -> DataFrame:
    """Occurrences of each hashtag text among readable records.

    Every element of ``entities.hashtags`` counts, or only the first one
    with ``first_only``; hashtags of retweeted statuses are not read.
    """
    tags = readable_tweets(raw, HASHTAG_SCHEMA) \
        .select(F.col("t.entities.hashtags").alias("h"))
    if first_only:
        tag = tags.select(F.get(F.col("h"), 0).getField("text").alias("tag"))
    else:
        tag = tags.select(F.explode("h").alias("e")) \
            .select(F.col("e.text").alias("tag"))
    return tag.where(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.count(F.lit(1)).alias("cnt"))


def top_hashtags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent hashtags over all landed tweets."""
    configure(spark)
    return top_k(hashtag_counts(raw_tweets(spark, data_dir)), n)


def top_hashtags_first_only(spark: SparkSession, data_dir: str,
                            n: int = 10) -> DataFrame:
    """The ``n`` most frequent first hashtags of each tweet."""
    configure(spark)
    return top_k(hashtag_counts(raw_tweets(spark, data_dir),
                                first_only=True), n)


USER_SCHEMA = "user struct<screen_name:string,name:string>"


def distinct_users(raw: DataFrame) -> DataFrame:
    """Distinct (screen_name, name) pairs of tweet authors."""
    users = readable_tweets(raw, USER_SCHEMA).where(F.col("t.user").isNotNull())
    return users.select(F.col("t.user.screen_name").alias("screen_name"),
                        F.col("t.user.name").alias("name")).distinct()


def save_distinct_users(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """Save the distinct user pairs as Parquet and report their number.

    The count is taken from the saved files and written beside them as a
    one-row JSON report; returns the pairs' path and the count.
    """
    path = new_folder(spark, "tweet_users")
    distinct_users(raw_tweets(spark, data_dir)).write.mode("overwrite") \
        .parquet(path)
    pairs = spark.read.parquet(path).count()
    spark.createDataFrame([(pairs,)], "pairs bigint").write \
        .mode("overwrite").json(path + "_report")
    return path, pairs


def distinct_tweet_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved distinct user pairs (their count is reported beside them)."""
    configure(spark)
    path, _ = save_distinct_users(spark, data_dir)
    return spark.read.schema("screen_name string, name string").parquet(path)


URL_SCHEMA = "id bigint, entities struct<urls:array<struct<expanded_url:string>>>"


def url_parts(raw: DataFrame) -> DataFrame:
    """Host, path and query of every expanded URL; an invalid URL gives
    NULL parts instead of failing, and an absent part is NULL."""
    urls = readable_tweets(raw, URL_SCHEMA).select(
        F.col("t.id").alias("id"),
        F.explode("t.entities.urls").alias("u")) \
        .select("id", F.col("u.expanded_url").alias("url"))

    def part(name: str):
        value = F.try_parse_url(F.col("url"), F.lit(name))
        return F.when(value != "", value)

    return urls.select("id", "url", part("HOST").alias("host"),
                       part("PATH").alias("path"),
                       part("QUERY").alias("query"))


def tweet_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and query of every expanded URL in tweets."""
    configure(spark)
    return url_parts(raw_tweets(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.  A record is readable
# when it is valid JSON holding one object.

_READABLE = ("(SELECT * FROM tweets WHERE json_valid(json)"
             " AND json_type(json) = 'OBJECT')")
_TAGS = ("from_json(json_extract(json, '$.entities.hashtags'),"
         " '[{\"text\": \"VARCHAR\"}]')")

TOP_HASHTAGS_SQL = f"""
WITH tags AS (SELECT unnest({_TAGS}) AS h FROM {_READABLE})
SELECT h.text AS tag, count(*) AS cnt FROM tags WHERE h.text IS NOT NULL
GROUP BY tag ORDER BY cnt DESC, tag DESC LIMIT 10"""

TOP_FIRST_HASHTAGS_SQL = f"""
WITH tags AS (SELECT {_TAGS}[1].text AS tag FROM {_READABLE})
SELECT tag, count(*) AS cnt FROM tags WHERE tag IS NOT NULL
GROUP BY tag ORDER BY cnt DESC, tag DESC LIMIT 10"""

DISTINCT_TWEET_USERS_SQL = f"""
SELECT DISTINCT json_extract_string(json, '$.user.screen_name') AS screen_name,
       json_extract_string(json, '$.user.name') AS name
FROM {_READABLE}
WHERE json_type(json_extract(json, '$.user')) = 'OBJECT'"""

# Landing keys, id and author of every readable record.
TWEET_ROWS_SQL = f"""
SELECT year, month, day, hour, CAST(json_extract(json, '$.id') AS BIGINT) AS id,
       json_extract_string(json, '$.user.screen_name') AS screen_name
FROM {_READABLE}"""
