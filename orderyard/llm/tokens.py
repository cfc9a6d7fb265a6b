"""Encode texts as BPE tokens with bounded lookahead, and decode them.

A merge list decides how far text still to come can change the tokens before
it: ``sufficient_lookahead`` computes that distance.  The encoder reads a word
block by block and emits every token that ends at least so far before the end
of what it has read, so a word of any length needs the memory of one block.
Short words, which are nearly all, fit one block and are remembered.

Decoding joins the bytes of the tokens and turns them into text with an
incremental UTF-8 state machine, again block by block.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.llm.textbytes import chunks
from orderyard.session import read_table

# Characters read at a time from a word too long to remember.
BLOCK = 256

# White-space-separated strings an encoder remembers before it starts anew.
REMEMBERED = 400_000

NO_MERGE = 1 << 60

# Characters that Unicode calls white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
GAPS = regex.compile(f"[{WHITE}]+")
# Separators that str.split takes for white space although they are none.
CONTROLS = regex.compile("[\x1c-\x1f]")
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")


def byte_alphabet() -> list[str]:
    """A printable character for each byte: itself where it is printable."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols after which later text can't change a token any more.

    Later text first changes the last token, by merging with it.  A change
    moves further left only if a later rule merges the token before the
    changed place with one that begins there, and that one begins with the
    left part of the rule before.  The longest such chain bounds the distance.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        longest = max(reach.get(right[:k], 0) for k in range(1, len(right) + 1))
        reach[left] = max(reach.get(left, 0), len(left) + longest)
    return max(reach.values(), default=0)


class Encoder(dict):
    """Token ids, as int32 bytes, of white-space-separated strings."""

    def __init__(self, model: str):
        super().__init__()
        model = json.loads(model)
        bpe = model["model"]
        self.vocabulary = bpe["vocab"]
        self.end = bpe["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m)
                  for m in bpe["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(
            [(a.removesuffix(self.end), b.removesuffix(self.end))
             for a, b in merges])
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.marks = regex.compile("|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)")

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a list of symbols, lowest rank first."""
        ranks = [self.ranks.get(pair, NO_MERGE) for pair in pairwise(symbols)]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            for k in (i - 1, i):
                if 0 <= k < len(ranks):
                    ranks[k] = self.ranks.get((symbols[k], symbols[k + 1]), NO_MERGE)
        return symbols

    def word(self, word: str) -> Iterator[str]:
        """The tokens of one word, each as soon as it is stable."""
        symbols = [self.alphabet[b] for b in word.encode()]
        symbols[-1] += self.end
        at = 0
        while len(symbols) - at > BLOCK + self.lookahead:
            # Before the end of the word, only tokens out of reach are stable.
            stable = BLOCK
            for token in self.merged(symbols[at:at + BLOCK + self.lookahead]):
                stable -= len(token)
                if stable < 0:
                    break
                at += len(token)
                yield token
        yield from self.merged(symbols[at:])

    def __missing__(self, string: str) -> bytes:
        plain = unicodedata.normalize("NFC", string)
        # A capital sigma has the same small letter wherever it stands.
        plain = plain.replace("\u03a3", "\u03c3").lower()
        pieces = [plain] if plain.isalpha() else PIECES.findall(plain)
        ids = np.array([self.vocabulary[token] for piece in pieces
                        for token in self.word(piece)], np.int32).tobytes()
        if len(string) <= BLOCK:
            if len(self) >= REMEMBERED:
                self.clear()
            self[string] = ids
        return ids

    def text(self, text: str) -> bytes:
        """The token ids of a whole text, as int32 bytes."""
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out += [self.plain(text[at:mark.start()]),
                    np.int32(self.special[mark[0]]).tobytes()]
            at = mark.end()
        return b"".join([*out, self.plain(text[at:] if at else text)])

    def plain(self, text: str) -> bytes:
        strings = GAPS.split(text) if CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, strings))


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """One encoder per Python worker and model, kept between tasks."""
    return Encoder(model)


def _encode(model: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = encoder(model).text
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text")):
                raw = data.tobytes()
                ids = [text_ids(raw[a:b].decode()) for a, b in
                       zip(offsets[:-1], offsets[1:], strict=True)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(low, high - low),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()),
                        pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    names=["doc_id", "ids"])
    return encode


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Token ids of every whole text: doc_id and ids (array of int).

    ``model`` is the content of a tokenizer file that describes a BPE with
    word ends over lower-cased text.  Names of special tokens in a text become
    these tokens.  A null or empty text has no tokens.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encode(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
                        " ids array<int>")


def decoded(ids: Iterator[int], table: dict[int, bytes], gap: bytes = b" ",
            block: int = 1 << 16) -> Iterator[str]:
    """Text of a sequence of ids, in pieces.

    A character whose bytes lie in two pieces comes out with the second.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), block):
        part = gap.join(map(table.__getitem__, ids[at:at + block]))
        yield machine.decode(gap + part if at else part)
    yield machine.decode(b"", final=True)


def _decode(model: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = json.loads(model)
        table = {i: token.encode() for token, i in parsed["model"]["vocab"].items()}
        table |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        for batch in batches:
            ids = batch.column("ids")
            for low in range(0, len(ids), 256):
                part = batch.slice(low, 256)
                text = ["".join(decoded(row.values.to_numpy().tolist(), table))
                        for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(text, pa.string())],
                    names=[*part.schema.names, "text"])
    return decode


def decode_documents(tokens: DataFrame, model: str) -> DataFrame:
    """Add the text that the ids of each row stand for.

    The model names no decoder of its own, so tokens are written as in its
    vocabulary with one space between two.
    """
    tokens = tokens.select("doc_id", "ids")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_decode(model),
                             f"doc_id {kind}, ids array<int>, text string")


def tokenizer_model(folder: str | None = None,
                    name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text per document."""
    model = tokenizer_model(tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    return decode_documents(encoded, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
        .alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
