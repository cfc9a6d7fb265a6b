"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderyard.llm import (benchmark_leaks, language_model, near_duplicates,
                           nearest_vectors, personal_data, repeated_passages, shards,
                           tokens, toxicity, web_archives)

DOCS = "doc_id bigint, text string, score string"


def invented_texts(count: int = 60) -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    random.seed(5)
    words = ["ka", "lomi", "Tarn", "vesu", "or", "pilt", "nemmo", "quay", "été", "zu"]
    text = lambda n: " ".join(random.choice(words) + random.choice(words)
                              for _ in range(n))
    shared, rows = text(14), []
    for i in range(count):
        own = text(random.choice([3, 20, 60]))
        if i % 5 == 1:
            own = f"{own} {shared} {text(4)}"
        if i % 5 == 2:
            own = re.sub(r"\S+$", "changed", rows[-1][1])
        if i % 10 == 3:
            own = rows[0][1]
        rows.append((i * 3 % count, own, None))
    return [*rows, (None, text(20), None), (7, None, "x"), (8, "", None), (9, " \n", None),
            rows[0], (rows[4][0], text(30), None), (500, "w" * 3000, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), DOCS).repartition(3)


def as_text(rows) -> list[str]:
    return sorted(map(str, map(tuple, rows)))


def test_near_duplicate_groups_match_brute_force(docs):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = (row.text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))}
                    if words else set())
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and sets[i]:
            group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, row in enumerate(rows):
        ids = [r.doc_id for r, g in zip(rows, group, strict=True)
               if g == group[i] and r.doc_id is not None]
        first = min(ids, default=None)
        want.append((row.doc_id, len(sets[i]), first, row.doc_id == first))
    assert as_text(near_duplicates.near_duplicates(docs, 4).collect()) == as_text(want)
    kept = near_duplicates.drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    empty = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + empty


def test_repeated_passages_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49) if doc_id is not None else ():
            first[text[i:i + 50]] = min(first.get(text[i:i + 50], doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49) if doc_id is not None else ():
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"x" * 50
        want.append((doc_id, len(text), bytes(itertools.compress(
            text, [not g for g in gone]))))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert as_text((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == as_text(want)


def test_shards_are_gapless_and_near_equal(docs):
    rows = shards.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest + total * 0.01


def test_tokens_match_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, model = Tokenizer.from_file(path), tokens.tokenizer_model()
    random.seed(2)
    pieces = ["th", "ing", "aa", "É", "Σ", "1", "'s", " ", "\x1c", "<|endoftext|>", "日", "!"]
    texts = ["".join(random.choices(pieces, k=n)) for n in (5, 40, 3000)]
    texts.append("".join(random.choices(["a", "an", "haha", "tion"], k=2500)))
    texts += [r.text or "" for r in docs.collect()]
    frame = docs.sparkSession.createDataFrame(enumerate(texts), "doc_id int, text string")
    out = tokens.decode_documents(tokens.encode_documents(frame, model), model)
    for row in out.collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_personal_data_matches_regular_expressions(docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+",
                "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind: str, found: str) -> bool:
        digits = re.sub(r"\D", "", found)
        return {"email": True, "phone": 8 <= len(digits) <= 15,
                "ip": all(int(p) <= 255 for p in found.split(".") if kind == "ip"),
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits)}[kind]

    random.seed(3)
    parts = ["@", "a", ".", "-", "+", "1", "12", "255", "4000000000000002", " ", "(", "b.c"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.choice([6, 15, 40])))
        want = [(k, m.start(), m.end()) for k, p in patterns.items()
                for m in re.finditer(p, text) if valid(k, m[0])]
        found = personal_data.find_spans(text)
        assert [s for s in found if s[0] in patterns] == want
    # Made-up addresses and token.
    frame = docs.sparkSession.createDataFrame(
        [("to x@y.example or 10.0.0.1; token: ab12cd34",), (None,)], "text string")
    assert [r.text for r in personal_data.mask_personal_data(frame).collect()] == [
        "to [EMAIL] or [IP]; token: [ACCOUNT]", None]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD_ROWS", 60)
    monkeypatch.setattr(nearest_vectors, "LEAF_ROWS", 8)
    draw = np.random.default_rng(1).normal(size=(200, 5)).round(1)
    rows = [(i // 2 * 25, v.tolist()) for i, v in enumerate(draw)]
    rows += [(100, None), (None, [1.0] * 5), (100, [math.nan] * 5), (100, []), (100, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = [(i, np.floor(np.float32(v).astype(float) * 1024)) for i, v in rows[:200]]
    want = []
    for n, (query, vector) in enumerate(whole):
        if query % 100 == 0:
            best = sorted((-int(vector @ v), i) for m, (i, v) in enumerate(whole) if m != n)
            want += [(query, r + 1, i, -s) for r, (s, i) in enumerate(best[:10])]
    got = nearest_vectors.top_inner_products(frame, "vec_id % 100 = 0").collect()
    assert as_text(got) == as_text(want)


def test_backoff_model_is_normalised_and_counts_are_exact(docs):
    rows = language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 4 != 0,
                                                       F.lit(True))).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None])
             for r in docs.collect()]
    training = [w for i, words in texts if i is None or i % 4 for w in words]
    count = {w: training.count(w) for w in set(training)}
    size, types = len(training), len(count)
    want = sorted((str(i), len(ws), sum(w in count for w in ws), round(sum(
        math.log10((count.get(w, 0) + 1) / (size + types + 1)) for w in ws), 6))
        for i, ws in texts)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6))
                  for r in rows) == want
    assert all(r.train_tokens == size and r.score < 0 for r in rows)
    # One-word texts: with the end mark's share, all successors of the begin
    # mark and of one word add up to less than one, and come close to it.
    known = [w.decode() for w in count if w]
    singles = docs.sparkSession.createDataFrame(
        [(4 * i, w) for i, w in enumerate(known)], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").withColumn("learn", F.coalesce(
        F.col("doc_id") % 4 != 0, F.lit(True))).union(
        singles.select(F.col("doc_id") + 4000, "text", F.lit(False)))
    scored = language_model.score_texts(both, F.col("learn")).filter("doc_id >= 4000")
    assert 0 < sum(10 ** r.score for r in scored.collect()) < 1


def backoff_scores(texts: list[list], training: list[list]) -> list[float]:
    """Scores of lists of tokens, computed from plain dictionaries of all counts."""
    count = Counter(w for words in training for w in words)
    count["begin"] = len(training)
    pairs = Counter(p for words in training for p in itertools.pairwise(["begin", *words]))
    size = sum(map(len, training)) + len(count)
    by_count = Counter(pairs.values())
    ratios = language_model.discounts([by_count[r] for r in range(1, 7)])
    chance = lambda w: (count[w] + 1) / size
    seen = {(a, b): n * (ratios[n - 1] if n <= 5 else 1) / (count[a] + 1)
            for (a, b), n in pairs.items()}
    kept, covered = Counter(), Counter()
    for (a, b), p in seen.items():
        kept[a] += p
        covered[a] += chance(b)
    return [sum(math.log10(seen.get((a, b)) or chance(b) * (1 - kept[a]) / (1 - covered[a]))
                for a, b in itertools.pairwise(["begin", *words])) for words in texts]


def test_every_word_has_bigrams_of_its_own(spark):
    # Made-up words, more than 16 bits can number, and each follows only one other.
    words = [f"w{i}" for i in range(70_000)]
    rows = [(i, " ".join(words[i * 100:i * 100 + 100])) for i in range(700)]
    rows += [(i + 1000, rows[i][1]) for i in range(0, 700, 3)]
    rows += [(5001, "w69998 w69999"), (5002, "w69999 w69998"), (5003, "w5 new w7 w8 w8")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.score for r in language_model.score_texts(
        docs, F.col("doc_id") < 5000).collect()}
    tokens = [[*text.split(), None] for _, text in rows]
    want = backoff_scores(tokens, tokens[:-3])
    assert [got[i] for i, _ in rows] == pytest.approx(want, abs=1e-6)


def test_a_frequent_bigram_is_counted_per_block_not_per_text(spark):
    docs = spark.createDataFrame([(i, "ka lomi " * 50) for i in range(3000)],
                                 "doc_id bigint, text string").coalesce(1)
    blocks = docs.select("doc_id", "text", F.lit(True).alias("training")).mapInArrow(
        language_model._pack, "block bigint, doc_ids array<bigint>, training binary,"
        " lengths binary, words binary, tokens binary, size bigint, learnt bigint")
    asked = blocks.drop("doc_ids").mapInArrow(language_model._ask(8), language_model.ASKED)
    # Three words with the end mark, the begin mark and four bigrams.
    sizes = asked.groupBy("block").agg(F.sum(F.length("keys") / 8).alias("n")).collect()
    assert [r.n for r in sizes] == [8] * len(sizes) and 0 < len(sizes) < 5


def test_toxicity_separates_held_out_texts(spark):
    random.seed(4)
    words = ["lomi", "tarn", "vesu", "pilt", "quay", "orrin"]
    rows = []
    for i in range(300):
        text = random.choices(words, k=30)
        if i % 3 == 0:
            text[random.randrange(30)] = "grobnik"  # stands for an insult
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = toxicity.fit(frame.filter("doc_id < 200"))
    got = toxicity.score(frame.filter("doc_id >= 200"), *model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in got) >= 0.95 * len(got)
    odd = spark.createDataFrame([(1, None, "a"), (None, "", "b")], DOCS)
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, *model).collect())
    untrained = toxicity.score(odd, *toxicity.fit(frame.limit(0))).collect()
    assert all(r.score < 0.5 for r in untrained)


def test_question_without_its_answer_is_no_leak(spark):
    question = " ".join(f"lomi{i} tarn{i}" for i in range(20))
    items = spark.createDataFrame([(1, question, "the grey quay of Orrin")],
                                  "item_id bigint, question string, answer string")
    docs = spark.createDataFrame(
        [(1, f"{question} and more", None), (2, f"{question}? The grey quay of Orrin.", None)],
        DOCS)
    assert [r.doc_id for r in benchmark_leaks.find_leaks(docs, items).collect()] == [2]
    assert [r.doc_id for r in benchmark_leaks.drop_leaks(docs, items).collect()] == [1]


def test_leaks_are_found_whatever_case_and_punctuation(spark):
    question = "Which quay did the lomi boats of Tarn leave before the vesu frost came"
    items = spark.createDataFrame(
        [(1, question, "the old pilt quay near Orrin harbour"), (2, None, None),
         (3, "Nemmo zu?", "Ka.")], "item_id bigint, question string, answer string")
    leak = f"{question}? -- The old PILT quay, near Orrin harbour!".upper()
    docs = spark.createDataFrame(
        [(10, "so " * 300 + leak + " end" * 90, "a"), (11, question[:30], "b"),
         (12, None, None), (13, "", None), (14, "x nemmo, zu ka y", None)], DOCS)
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (14, 3)}
    kept = benchmark_leaks.drop_leaks(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [11, 12, 13]


def test_leaks_are_found_with_the_answer_far_from_the_question(spark):
    # A made-up exam with its key at the end.
    question = " ".join(f"ask{i}" for i in range(20))
    answer = " ".join(f"reply{i}" for i in range(20))
    items = spark.createDataFrame([(1, question, answer)],
                                  "item_id bigint, question string, answer string")
    docs = spark.createDataFrame(
        [(1, f"{question} {'so on ' * 500} {answer}", None), (2, question, None)], DOCS)
    assert [r.doc_id for r in benchmark_leaks.find_leaks(docs, items).collect()] == [1]


def test_leaks_are_found_without_spaces_and_between_curly_quotes(spark):
    # Made-up items and texts.
    items = spark.createDataFrame(
        [(1, "河边的旧码头在什么时候关闭", "第一次霜冻之前"),
         (2, "Which quay did the boats leave", "the old one near Orrin")],
        "item_id bigint, question string, answer string")
    docs = spark.createDataFrame(
        [(1, "他们说河边的旧码头在什么时候关闭？第一次霜冻之前。然后回家了", None),
         (2, "so “which quay”—did the ‘boats’ leave… the old one—near “Orrin”", None)], DOCS)
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_item_scores_do_not_depend_on_how_items_are_split(spark, monkeypatch):
    items = spark.createDataFrame(
        [(i, f"which quay {'of Tarn ' * (i % 7)} has w{i} and w{i % 5}", f"the x{i % 3}")
         for i in range(40)], "item_id bigint, question string, answer string")

    def shares() -> dict:
        return {item: index.shares[i] for index in benchmark_leaks.item_indexes(items, 5)
                for i, item in enumerate(index.ids)}
    whole = shares()
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 10)
    assert len(whole) == 40 and shares() == whole


def test_arc_archives_become_warc_with_revisits(spark, tmp_path):
    # Made-up captures in both header versions; payload "A" repeats.
    payloads = {1: "A" * 1500, 2: "b\r\n\r\nWARC/1.1", 3: "A" * 1500, 4: "", 5: "A" * 1500}
    for version, pages in ((1, (1, 2, 3)), (2, (4, 5))):
        about = f"{version} 0 test\nURL ...\n"
        out = f"filedesc://x 0.0.0.0 20010101000000 text/plain {len(about)}\n{about}\n"
        for page in pages:
            body = f"HTTP/1.0 200 OK\r\nX-Number: {page}\r\n\r\n{payloads[page]}"
            more = "200 - - 0 x " if version == 2 else ""
            out += f"http://a.example/{page} 192.0.2.1 2001 text/html {more}{len(body)}\n{body}\n"
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(out.encode())
    web_archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Number")
    got = web_archives.read_captures(spark, str(tmp_path / "warc"), "X-Number").collect()
    kept = {r.id: r["rank"] for r in got}
    assert {(r["rank"], r.type, r.size, kept.get(r.refers_to)) for r in got} == {
        (1, "revisit", 1500, 5), (2, "response", 13, None), (3, "revisit", 1500, 5),
        (4, "response", 0, None), (5, "response", 1500, None)}
    assert all(r.digest == hashlib.sha1(payloads[r["rank"]].encode()).hexdigest()
               and r.date == "2001-01-01T00:00:00Z" for r in got)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert shards.shard_by_bytes(none, 4).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert nearest_vectors.top_inner_products(vectors, "vec_id % 100 = 0").count() == 0
