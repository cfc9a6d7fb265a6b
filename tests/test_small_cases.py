"""Hand-made cases for employees, customers, cells, tweets, text and
functions.  All names, lines and records here are made up for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F
from orderyard.plans import customers, employees, stocks, text, tweets
from tests.tables import (CUSTOMER_LINES_SCHEMA, DEPARTMENTS_SCHEMA,
                          EMPLOYEES_SCHEMA, TWEETS_SCHEMA, write_tables)


def employee_tables(spark, rows, departments=()):
    """Made-up employees from (id, name, salary, dept_id, bday)."""
    emp = [(i, name, salary, None, None, None, dept, bday)
           for i, name, salary, dept, bday in rows]
    return write_tables(spark, {
        "employees": (emp, EMPLOYEES_SCHEMA),
        "departments": (list(departments), DEPARTMENTS_SCHEMA)})


def test_employee_department_joins(spark):
    # Two unknown departments with one employee each, a crowded one, a small one
    # and two empty ones.
    staff = {60: ["Bo"], 61: ["Gus"], 21: ["Cy", "Di", "Ed"], 22: ["Fay"]}
    names = {20: "Lighthouse", 21: "Crew IT", 22: "Boats", 23: "Ropes"}
    folder = employee_tables(
        spark, [(i, name, 1.0, dept, "") for i, (dept, name) in enumerate(
            (d, n) for d, people in staff.items() for n in people)], names.items())
    known = {(n, names.get(d)) for d, people in staff.items() for n in people}
    both = {pair for pair in known if pair[1]}

    def pairs(job):
        return sorted(((r.name, r.dept_name) for r in job(spark, folder).collect()), key=str)
    assert pairs(employees.emp_dept_inner_join) == sorted(both, key=str)
    assert pairs(employees.emp_dept_left_join) == sorted(known, key=str)
    assert pairs(employees.emp_dept_right_join) == sorted(
        both | {(None, "Lighthouse"), (None, "Ropes")}, key=str)
    groups = {r.dept_id: (r.employees, r.departments)
              for r in employees.emp_dept_cogroup(spark, folder).collect()}
    assert groups == {d: (staff.get(d, []), [names[d]] if d in names else [])
                      for d in {*staff, *names}}
    assert {r.name for r in employees.emp_without_dept(spark, folder)
            .collect()} == {"Bo", "Gus"}
    assert {r.name for r in employees.emp_dept_name_contains(
        spark, folder).collect()} == {"Cy", "Di", "Ed"}


def test_salary_sum_counts_repeated_records(spark):
    folder = employee_tables(spark, [
        (5, "Nia", 1.5, 1, ""), (5, "Nia", 1.5, 1, ""), (5, "Nia", 1.5, 1, ""),
        (5, "Nia", 2.25, 2, ""), (6, "Oz", 4.0, None, "")])
    assert {r.id: r.salary for r in employees.emp_salary_by_id(
        spark, folder).collect()} == {5: 6.75, 6: 4.0}


def test_zodiac_signs_and_unreadable_birthdays(spark):
    days = {"3-21-1980": "Aries", "2-29-2000": "Pisces", "2-29-2001": None,
            "13-1-1990": None, "soon": None, "": None}
    folder = employee_tables(spark, [
        (i, "Uma", 1.0, 1, day) for i, day in enumerate(days)])
    signs = {r.id: r.sign
             for r in employees.emp_zodiac(spark, folder).collect()}
    assert signs == dict(enumerate(days.values()))
    edge = spark.createDataFrame(
        [("12-22-2000",), ("1-19-2000",), ("1-20-2000",), ("12-21-2000",),
         ("02-19-1999",), ("",), (None,)], "bday string")
    fn = employees.register_zodiac(spark)
    got = [r.sign for r in edge.select(F.expr(f"{fn}(bday)").alias("sign"))
           .collect()]
    assert got == ["Capricorn", "Capricorn", "Aquarius", "Sagittarius",
                   "Pisces", None, None]


# Made-up customer lines: one repeated exactly, three outside the USA, two bad.
CUSTOMER_LINES = [
    "41|Greta|Seattle|USA|7.5",
    "42|Hugo|New York|USA|12.0",
    "43|Hana|Seattle|USA|3.25",
    "43|Hana|Seattle|USA|3.25",
    "44|Otis|Alpharetta|USA|40.25",
    "45|Gil|NEW YORK|USA|17.0",
    "46|Lena|Bergen|Norway|5.0",
    "47|Arne|Oslo|Norway|6.5",
    "48|Noor|Utrecht|Netherlands|8.0",
    "?9|Nobody|Seattle|USA|1.5",
    "50|Cut short|Seattle",
]


def customer_folder(spark):
    rows = [("c.txt", i + 1, line) for i, line in enumerate(CUSTOMER_LINES)]
    return write_tables(spark, {
        "customer_lines": (rows, CUSTOMER_LINES_SCHEMA)})


def test_customer_cleansing_reports(spark):
    folder = customer_folder(spark)
    clean = customers.customer_cleansing(spark, folder)
    assert clean.count() == 5
    clean.unpersist()
    stats = customers.customer_credit_stats(spark, folder).collect()[0]
    assert (stats.total, stats.cnt, stats.mean) == (80.0, 5, 16.0)
    initials = {r.initial: r.names for r in
                customers.customer_names_by_initial(spark, folder).collect()}
    assert initials == {"G": ["Gil", "Greta"], "H": ["Hana", "Hugo"], "O": ["Otis"]}
    states = {r.state: r.cnt for r in
              customers.customer_count_by_state(spark, folder).collect()}
    assert states == {"GA": 1, "NY": 2, "WA": 2}
    countries = {r.country: r.cnt for r in
                 customers.customer_count_by_country(spark, folder).collect()}
    assert countries == {"USA": 5, "Norway": 2, "Netherlands": 1}


def test_customer_dimension_is_idempotent_and_split_safe(spark):
    # Made-up lines: id 71 changes city in a later file.
    lines = spark.createDataFrame(
        [("a.txt", 1, "71|Runa|Boston|USA|1.0"),
         ("a.txt", 2, "72|Tove|Seattle|USA|2.0"),
         ("b.txt", 1, "71|Runa|Seattle|USA|3.0")], CUSTOMER_LINES_SCHEMA)
    once = customers.merge_dimension(None, lines)
    twice = customers.merge_dimension(once, lines)
    first = lines.where(F.col("file_name") == "a.txt")
    rest = lines.where(F.col("file_name") == "b.txt")
    split = customers.merge_dimension(
        customers.merge_dimension(None, rest), first)
    expected = sorted(once.collect())
    assert sorted(twice.collect()) == expected
    assert sorted(split.collect()) == expected
    assert {r.id: r.city for r in expected} == {71: "Seattle", 72: "Seattle"}


LOG_SCHEMA = ("row_key string, family string, qualifier string, ts bigint,"
              " seq bigint, op string, value string")

# A made-up write log: shadowing by seq, a family delete, a row delete and a
# later put, and more versions than each family keeps.
CELL_LOG = [
    ("r1", "a", "credit", 10, 1, "put", "71.25"),
    ("r1", "a", "credit", 20, 2, "put", "64.10"),
    ("r1", "a", "credit", 20, 3, "put", "88.80"),
    ("r1", "a", "credit", 5, 4, "put", "12.05"),
    ("r1", "c", "name", 10, 5, "put", "Vera"),
    ("r1", "c", "name", 30, 6, "put", ""),
    ("r1", "o", "pid1", 10, 7, "put", "k2"),
    ("r1", "o", "pid10", 10, 8, "put", "k6"),
    ("r1", "o", "qty10", 10, 9, "put", "3"),
    ("r1", "o", "pid2", 10, 10, "put", "k4"),
    ("r1", "o", "price2", 10, 11, "put", "x"),
    ("r2", "a", "credit", 10, 12, "put", "1.00"),
    ("r2", None, None, 15, 13, "delete_row", None),
    ("r3", "a", "credit", 10, 14, "put", "2.00"),
    ("r3", None, None, 15, 15, "delete_row", None),
    ("r3", "c", "name", 16, 16, "put", "Back"),
    ("r1", "o", None, 9, 17, "delete_family", None),
    ("r1", "o", "pid1", 8, 18, "put", "old"),
]


# Made-up tweets: a truncated record, hashtags first, retweeted tags, ties.
TWEETS = [
    '{"id": 1, "entities": {"hashtags": [{"text": "b"}, {"text": "a"}]}}',
    '{"entities": {"hashtags": [{"text": "a"}]}, "id": 2}',
    '{"id": 3, "entities": {"hashtags": [{"text": "c"}]}, "retweeted_status":'
    ' {"text": "x", "entities": {"hashtags": [{"text": "zz"}]}}}',
    '{"id": 4, "entities": {"hashtags": [{"text": "b"}, {"text": "c"',
    '{"id": 5, "entities": {"hashtags": null}}',
    '{"id": 6, "entities": {"hashtags": [{"text": "\\u00f1and\\u00fa"},'
    ' {"text": "ñandú"}]}, "user": {"screen_name": "s", "name": null}}',
]


def test_top_hashtags_counts_and_ties(spark):
    rows = [(2024, 3, 1, 1, j) for j in TWEETS]
    folder = write_tables(spark, {"tweets": (rows, TWEETS_SCHEMA)})
    top = [(r.tag, r.cnt) for r in tweets.top_hashtags(spark, folder, 3)
           .collect()]
    # Ties go to the greater tag: "ñandú" > "a" and "c" > "b" by code point.
    assert top == [("ñandú", 2), ("a", 2), ("c", 1)]
    everything = [(r.tag, r.cnt) for r in
                  tweets.top_hashtags(spark, folder, 10).collect()]
    assert everything == [("ñandú", 2), ("a", 2), ("c", 1), ("b", 1)]
    first = dict((r.tag, r.cnt) for r in tweets.top_hashtags_first_only(
        spark, folder).collect())
    assert first == {"b": 1, "a": 1, "c": 1, "ñandú": 1}
    users = tweets.distinct_tweet_users(spark, folder).collect()
    assert [(r.screen_name, r.name) for r in users] == [("s", None)]


def test_url_parts(spark):
    df = spark.createDataFrame(
        [(1, "http://shop3.example.com/p/12?ref=tw"), (2, "http://bad url/x"),
         (3, "http://host.example.com")], "id bigint, url string")
    rows = df.select(
        "id", *[F.try_parse_url("url", F.lit(p)).alias(p.lower())
                for p in ("HOST", "PATH", "QUERY")]).collect()
    assert (rows[0].host, rows[0].path, rows[0].query) == (
        "shop3.example.com", "/p/12", "ref=tw")
    assert (rows[1].host, rows[1].path, rows[1].query) == (None, None, None)


def test_word_count_splits_on_single_spaces_only(spark):
    lines = spark.createDataFrame(
        [(" a  b\tc ",), ("",), ("a",)], "line string")
    counts = {r.word: r.cnt for r in text.token_counts(lines).collect()}
    assert counts == {"a": 2, "b\tc": 1}


def test_non_space_chars_count_code_points(spark):
    df = spark.createDataFrame([("日本 語\n\r\n",)], "t string")
    assert df.select(text.non_space_chars(F.col("t")).alias("n")) \
        .collect()[0].n == 6


def test_customer_reports_share_one_cached_cleansing(spark):
    folder = customer_folder(spark)
    reports = customers.customer_reports(spark, folder)
    assert set(reports) == {"customer_credit_stats", "customer_names_by_initial",
                            "customer_count_by_state", "customer_names_by_state"}
    stats = reports["customer_credit_stats"].collect()[0]
    assert (stats.total, stats.cnt) == (80.0, 5)


def test_exchanges_keep_all_rows_under_any_name(spark):
    # Made-up prices on exchanges that look like numbers or differ in case.
    rows = [(exchange, "AAA", "2012-05-0%d" % i, *[1.5] * 4, 10, 1.5)
            for i, exchange in enumerate(["007", "7", "NYSE", "nyse"], 1)]
    folder = write_tables(spark, {"stocks": (
        rows, "exchange string, symbol string, ymd string, price_open float,"
              " price_high float, price_low float, price_close float, volume int,"
              " price_adj_close float")})
    got = {(r.target, r.exchange) for r in
           stocks.stock_split_by_exchange(spark, folder).collect()}
    assert got == {("stocks_007", "007"), ("stocks_7", "7"),
                   ("stocks_nyse", "NYSE"), ("stocks_nyse", "nyse")}


def test_only_incomplete_json_is_unreadable(spark):
    # Made-up records: a wrongly typed field, a cut record and trailing text.
    records = ['{"id": "x", "text": "kept"}', '{"id": 2', '{"id": 3} more', '{"id": 4}']
    raw = spark.createDataFrame([(r,) for r in records], "json string")
    got = [(r.t.id, r.t.text) for r in tweets.readable_tweets(raw).collect()]
    assert got == [(None, "kept"), (4, None)]


def test_text_after_a_json_object_is_unreadable(spark):
    texts = ['{"id":1} {"id":2}', '{"id":3} x}', '{"id":4}}', '{"id":5},{"id":6}',
             '{"id":7, "text":"a } { b"}', ' {"id":8}\n', '{"id":9, "id":9}']
    raw = spark.createDataFrame([(text,) for text in texts], "json string")
    assert [r.t.id for r in tweets.readable_tweets(raw).collect()] == [7, 8, 9]
