"""Find training documents that contain items of a benchmark.

The benchmark becomes a BM25 index: for each word, the entries that have it and
its share of each entry's own score.  An item is an entry as a whole, and so are
its question and its answer, which can lie far apart in a document.  Every
document is cut into overlapping passages long enough for any entry, and every
passage is a query.

Retrieval prunes as block-max WAND does, without losing a result.  Entries lie in
blocks; a word's weight in a block is bounded by its largest share there.  The
most common words of an entry together stay below the threshold, so an entry can
only be reached through its other words, and its block only if the bounds of
the words found add up to the threshold.  What remains is scored in full, and
then checked word for word: an item counts as contained if enough of its
five-word sequences, over question and answer, occur in the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm.stash import stash
from orderyard.llm.textbytes import chunks, shingle_hashes, word_hashes
from orderyard.session import read_table

# Items whose index is sent to every task at once; more are done in turns.
INDEX_ITEMS = 20_000
BLOCK_ENTRIES = 16

# A passage must cover this share of an entry's BM25 score, of which the
# commonest words, left out at first, may make up the smaller share.
THRESHOLD, COMMON_SHARE = 0.6, 0.3

K1, B = 1.2, 0.75

# Beyond ASCII, what is no letter, mark or number separates words, and each
# character of a script written without spaces is a word.
OTHER_GAPS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]+")
BEYOND_LATIN = re.compile("[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u02af]")
UNSPACED = regex.compile(r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}"
                         r"\p{Myanmar}])")

# Bytes that separate words: all ASCII except letters and digits.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def spaced(text: str) -> bytes:
    """A text in small letters, with ASCII between all its words."""
    text = text.lower()
    if BEYOND_LATIN.search(text):
        text = UNSPACED.sub(r" \1 ", OTHER_GAPS.sub(" ", text))
    return text.encode()


def lowered(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same run of texts in small letters, with ASCII between all words."""
    texts = [spaced(data[a:b].tobytes().decode("utf-8", "replace"))
             for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return (np.frombuffer(b"".join(texts), np.uint8),
            np.cumsum([0, *map(len, texts)]))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a list of texts, and where each text's words begin."""
    parts = [spaced(text) for text in texts]
    return word_hashes(np.frombuffer(b"".join(parts), np.uint8),
                       np.cumsum([0, *map(len, parts)]), GAPS)


class ItemWords:
    """What all items of a benchmark together say about its words."""

    def __init__(self):
        self.items = self.total = self.longest = 0
        self.spread = Counter()

    def add(self, items: list[tuple[int, str, str]]) -> None:
        words, begins = words_of([f"{q} {a}" for _, q, a in items])
        self.items += len(items)
        self.total += len(words)
        self.longest = max(self.longest, int(np.diff(begins).max(initial=0)))
        for a, b in zip(begins[:-1], begins[1:], strict=True):
            self.spread.update(set(words[a:b].tolist()))


class ItemIndex:
    """Inverted index of some items (id, question, answer), none without words.

    Scores depend on the words of all items, not on which share an index.
    """

    def __init__(self, items: list[tuple[int, str, str]], shingle_words: int,
                 every: ItemWords):
        self.shingle_words = shingle_words
        words, begins = words_of([f"{q} {a}" for _, q, a in items])
        self.ids = [item[0] for item in items]
        self.shingles = [self._sets([f"{q} {a}", q, a]) for _, q, a in items]
        terms = [Counter(words[a:b].tolist())
                 for a, b in zip(begins[:-1], begins[1:], strict=True)]
        sizes = np.diff(begins)
        # A part without a sequence of its own can't make up for the other part.
        parts, edges = words_of([part for item in items for part in item[1:]])
        long = np.flatnonzero(np.diff(edges) >= shingle_words)
        entries = terms + [Counter(parts[edges[k]:edges[k + 1]].tolist()) for k in long]
        self.owner = np.append(np.arange(len(items)), long // 2)
        lengths = np.append(sizes, np.diff(edges)[long])
        # A passage that starts every ``stride`` words holds any item whole.
        self.stride, spread = every.longest, every.spread
        postings = []
        self.shares = []
        self.rest = np.zeros(len(entries))
        for i, entry in enumerate(entries):
            norm = K1 * (1 - B + B * lengths[i] * every.items / every.total)
            weight = {t: math.log(1 + (every.items - spread[t] + 0.5) / (spread[t] + 0.5))
                      * n * (K1 + 1) / (n + norm) for t, n in entry.items()}
            total = sum(weight.values())
            self.shares.append({t: w / total for t, w in weight.items()})
            for term, share in sorted(self.shares[-1].items(),
                                      key=lambda x: (-spread[x[0]], x[0])):
                if self.rest[i] + share <= COMMON_SHARE:
                    self.rest[i] += share
                else:
                    postings.append((term, i, share))
        postings.sort()
        term, entry, share = zip(*postings, strict=True)
        term = np.array(term, np.uint64)
        self.entry, self.share = np.array(entry), np.array(share)
        self.terms, self.begins = np.unique(term, return_index=True)
        self.begins = np.append(self.begins, len(term))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.terms >> np.uint64(48)] = True
        # The largest share of each word in each block of entries.
        pair = np.repeat(np.arange(len(self.terms)), np.diff(self.begins))
        keys = pair * (len(entries) // BLOCK_ENTRIES + 1) + self.entry // BLOCK_ENTRIES
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.block = (self.entry // BLOCK_ENTRIES)[first]
        self.block_share = np.maximum.reduceat(self.share, first)
        self.block_begins = np.searchsorted(pair[first], np.arange(len(self.terms) + 1))
        self.block_rest = np.maximum.reduceat(
            self.rest, np.arange(0, len(entries), BLOCK_ENTRIES))

    def _sets(self, texts: list[str]) -> list[tuple[int, np.ndarray]]:
        """Words in a sequence and the sequences; a short text is one sequence."""
        out = []
        for text in texts:
            words, begins = words_of([text])
            size = min(self.shingle_words, max(1, len(words)))
            out.append((size, shingle_hashes(words, begins, size)[0]))
        return out

    def _reached(self, passage: np.ndarray, term: np.ndarray, begins: np.ndarray,
                 target: np.ndarray, share: np.ndarray, rest: np.ndarray
                 ) -> np.ndarray:
        """Codes passage * len(rest) + target whose shares reach the threshold."""
        count = begins[term + 1] - begins[term]
        row = (np.repeat(begins[term] - np.cumsum(count) + count, count)
               + np.arange(count.sum()))
        code = np.repeat(passage, count) * len(rest) + target[row]
        found, where = np.unique(code, return_inverse=True)
        total = np.bincount(where, share[row], len(found)) + rest[found % len(rest)]
        return found[total >= THRESHOLD - 1e-9]

    def candidates(self, words: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) of all passages that score at least the threshold for an entry."""
        near = np.flatnonzero(self.maybe[words >> np.uint64(48)])
        term = np.searchsorted(self.terms, words[near])
        hit = self.terms[np.minimum(term, len(self.terms) - 1)] == words[near]
        near, term = near[hit], term[hit]
        text = np.searchsorted(begins, near, "right") - 1
        # Each word lies in the passage that starts in its stretch and in the one
        # before.  Numbers of passages are unique over all texts.
        starts = np.cumsum(np.append(0, np.diff(begins) // self.stride + 2))
        own = starts[text] + (near - begins[text]) // self.stride + 1
        pairs = np.unique(np.concatenate([own, own - 1]) * len(self.terms)
                          + np.concatenate([term, term]))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)
        blocks = self._reached(passage, term, self.block_begins, self.block,
                               self.block_share, self.block_rest)
        keep = np.isin(passage, np.unique(blocks // len(self.block_rest)))
        passage, term = passage[keep], term[keep]
        found = set()
        for code in self._reached(passage, term, self.begins, self.entry, self.share,
                                  self.rest):
            number, entry = divmod(int(code), len(self.rest))
            text = int(np.searchsorted(starts, number, "right")) - 1
            low = begins[text] + (number - starts[text] - 1) * self.stride
            inside = set(words[max(low, begins[text]):min(low + 2 * self.stride,
                                                          begins[text + 1])].tolist())
            if sum(s for t, s in self.shares[entry].items() if t in inside) >= THRESHOLD:
                found.add((text, int(self.owner[entry])))
        return found

    def leaks(self, data: np.ndarray, offsets: np.ndarray, least: float
              ) -> list[tuple[int, int, float, float, float]]:
        """Text, item id and shares of the item, question and answer it contains."""
        words, begins = word_hashes(*lowered(data, offsets), GAPS)
        out, last, seen = [], None, {}
        for text, item in sorted(self.candidates(words, begins)):
            if text != last:
                last, seen = text, {}
            own = words[begins[text]:begins[text + 1]]
            for size, _ in self.shingles[item]:
                if size not in seen:
                    seen[size] = shingle_hashes(own, np.array([0, len(own)]), size)[0]
            shares = [float(np.isin(part, seen[size]).mean()) if len(part) else 1.0
                      for size, part in self.shingles[item]]
            if shares[0] >= least and min(shares[1:]) >= least / 2:
                out.append((text, self.ids[item], *shares))
        return out


def item_indexes(items: DataFrame, shingle_words: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each of about ``INDEX_ITEMS`` at most."""
    items = stash(items.filter("item_id is not null").select(
        F.col("item_id").cast("bigint"), F.coalesce("question", F.lit("")),
        F.coalesce("answer", F.lit(""))).toDF("item_id", "question", "answer")
        .distinct(), "items")
    turns = math.ceil(items.count() / INDEX_ITEMS)

    def rows_of(turn: int) -> list[tuple]:
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect()
        return [tuple(row) for row in sorted(rows)
                if len(words_of([f"{row.question} {row.answer}"])[0])]

    every = ItemWords()
    for turn in range(turns):
        every.add(rows_of(turn))
    for turn in range(turns):
        if rows := rows_of(turn):
            yield ItemIndex(rows, shingle_words, every)


LEAKS = ("doc_id bigint, item_id bigint, overlap double, question_overlap double,"
         " answer_overlap double")


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
               least: float = 0.8) -> DataFrame:
    """Which documents (doc_id, text) contain which items (item_id, question, answer).

    One row for each document and item of which at least the share ``least`` of
    the five-word sequences occurs in the document, and at least half that share
    of both the question's and the answer's; case and punctuation don't count.  Null or empty texts contain nothing, and items without words or id
    are in nothing.  Repeated documents are reported each time.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for index in item_indexes(items, shingle_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared
                   ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, data, offsets in chunks(batch.column("text")):
                    if rows := shared.value.leaks(data, offsets, least):
                        text, *rest = (pa.array(c) for c in zip(*rows, strict=True))
                        part = batch.column("doc_id").slice(low)
                        yield pa.RecordBatch.from_arrays(
                            [part.take(text), *rest],
                            names=[c.split()[0] for c in LEAKS.split(", ")])
        found = found.union(docs.mapInArrow(search, LEAKS))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
               least: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all columns, that contain none of the items."""
    for index in item_indexes(items, shingle_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared
                  ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, high, data, offsets in chunks(batch.column("text")):
                    keep = np.ones(high - low, bool)
                    keep[[r[0] for r in shared.value.leaks(data, offsets, least)]] = False
                    yield batch.slice(low, high - low).filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def split_items(benchmark: DataFrame) -> DataFrame:
    """Question and answer of items given as one text: its last sentence answers."""
    parts = F.regexp_extract("text", r"(?s)^(.*[.?!:]\s+)?(.*\S)\s*$", 1)
    return benchmark.select("item_id", parts.alias("question"), F.substring(
        F.col("text"), F.length(parts) + 1, F.length("text")).alias("answer"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      split_items(read_table(spark, data_dir, "benchmark")))
