"""Collocations, language identification and ranked search on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderyard.llm import collocations, language_id, lexical_search

LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts() -> list[tuple]:
    """Made-up documents with odd rows: nulls, copies, ties, one over two megabytes."""
    random.seed(11)
    words = ["Ka", "lo", "mi", "tarn", "vé", "or,", "pilt.", "nemmo\n", "quay", "zu\t"]
    rows = [(i, " ".join(random.choices(words, k=random.choice([1, 9, 70]))),
             random.choice(["aa", "bb", None])) for i in range(90)]
    return [*rows, rows[3], rows[3], (None, rows[4][1], "aa"), (7, "tarn quay", "aa"),
            (200, None, "aa"), (201, "", "bb"), (202, " .,! ", None), (203, None, None),
            (204, "ka lo mi; " * 230_000, "bb")]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id bigint, text string, lang string, score string, rank int, words int"
    rows = [(*row, "own", 1, 2) for row in made_up_texts()]
    return spark.createDataFrame(rows, schema).repartition(4)


def counted_phrases(rows, least: int, count: int) -> list[tuple]:
    """Collocations by plain counting of all phrases."""
    counts, out = defaultdict(Counter), []
    for _, text, lang in rows:
        own = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 5)
                       for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * frequent[p[i:j]]}
        rated = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k)
                           for k in range(1, len(p)))
            rated.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for
                rank, (score, a, p, left, right) in enumerate(sorted(rated)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("count", [2000, 4])
def test_collocations_match_plain_counting(docs, count):
    want = counted_phrases(made_up_texts(), 5, count)
    got = collocations.collocations(docs, least=5, count=count)
    assert sorted(map(tuple, got.collect())) == want
    assert {row[0] for row in want} == {"aa", "bb", "und"}


def test_collocations_of_empty_table(docs):
    assert collocations.collocations(docs.limit(0)).collect() == []


def ranked(rows, items, count: int) -> list[tuple]:
    """Scores of every item and document, one after another."""
    terms = lambda text: Counter(re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    docs = [(doc_id, terms(text)) for doc_id, text, _ in rows]
    held = Counter(term for _, own in docs for term in own)
    filled, every = sum(bool(own) for _, own in docs), sum(own.total() for _, own in docs)
    asked, out = defaultdict(set), []
    for item_id, text in items:
        asked[item_id] |= set(terms(text))
    for item_id in asked.keys() - {None}:
        scores = []
        for doc_id, own in docs:
            size = 50 + 50 * own.total() * filled // every
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                * (10 ** 9 * own[t] // (1000 * own[t] + 20 * size)) for t in asked[item_id] & own.keys())
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if gone else doc_id, -score) for
                rank, (score, gone, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("count", [50, 3])
def test_search_matches_plain_scoring(spark, docs, monkeypatch, count):
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 2)
    items = [(1, "Tarn, quay"), (2, "ka LO mi zu vé"), (3, None), (4, "nowhere"), (5, "pilt"),
             (5, "or"), (5, "or"), (None, "ka"), (6, "")]
    table = spark.createDataFrame([(*item, 0) for item in items],
                                  "item_id int, text string, doc_id int")
    got = lexical_search.search(docs, table, count)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(made_up_texts(), items, count)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "ka")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_languages_of_odd_texts(spark, docs):
    known = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"),
         ("der Hund", None)], "text string, language string")
    model = language_id.fit(known)
    assert model.languages == ["en", "fr"]
    texts = spark.createDataFrame(
        [(1, "the dog", 5), (2, "le chien", 5), (3, None, 5), (4, "12 %", 5), (4, "12 %", 5),
         (5, "", 5), (6, "the dog " * 300_000, 5)], "doc_id int, text string, language int")
    rows = language_id.identify(texts, model).collect()
    assert sorted((r.doc_id, r.language) for r in rows) == [
        (1, "en"), (2, "fr"), (3, "und"), (4, "und"), (4, "und"), (5, "und"), (6, "en")]
    assert all(0 <= r.certainty <= 1 for r in rows)
    extra = language_id.identify(docs, model)
    assert extra.columns == [*docs.columns, "language", "certainty"]
    assert extra.count() == docs.count()
    nothing = language_id.fit(known.limit(0))
    assert {r.language for r in language_id.identify(texts, nothing).collect()} == {"und"}
    assert language_id.identify(texts.limit(0), model).collect() == []


def test_held_out_languages_are_found(spark, sf_dir):
    found = language_id.document_languages(spark, sf_dir).filter("held_out")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    right = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert found.join(docs, "doc_id").agg(F.avg(right)).first()[0] >= 0.97
