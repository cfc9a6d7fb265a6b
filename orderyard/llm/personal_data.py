"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass over a text finds the places where personal data can be:
at-signs, plus signs, digits, address schemes and words that announce an
account.  A small parser for each kind then expands the anchor to the exact
bounds and validates what it found.  Text without anchors costs that pass only.

Kinds: email, ip, card (16 to 19 digits with a right check digit), phone (8 to
15 digits after a plus sign), url (an address that carries a user's name or
password) and account (the value after a word such as token, login or IBAN).
Matches of a kind are leftmost and don't overlap; a match that fails validation
is passed over as a whole.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.session import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "url", "account"]

# Words that announce an identifier; also found capitalised and in capitals.
CUES = ["account", "acct", "iban", "login", "passport", "password", "secret",
        "ssn", "token", "username", "api_key"]

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[A-Za-z0-9.-]+")
# A value has a digit in it, so that plain words after a cue are left alone.
VALUE = re.compile(r"(?:\s?(?:number|no\.?|id))?\s?[:=#]\s?[\"']?"
                   r"((?=[^\s\"']*[0-9])[A-Za-z0-9][A-Za-z0-9_.-]{4,}[A-Za-z0-9])",
                   re.IGNORECASE)

SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton; every anchor comes with its group and its length."""
    automaton = ahocorasick.Automaton()
    for group, words in (("digit", string.digits), ("@", "@"), ("+", "+"),
                         ("://", ["://"]),
                         ("cue", [f(w) for w in CUES
                                  for f in (str.lower, str.capitalize, str.upper)])):
        for word in words:
            automaton.add_word(word, (group, len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    total += sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) in characters, by kind and then start."""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)
    last_at, last_digit = -1, -2

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end))

    for at, (group, length) in anchors().iter(text):
        if group == "digit":
            if at != last_digit + 1 and at >= done["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255
                                            for p in m[0].split(".")))
            last_digit = at
            if at >= done["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                take("card", at, m.end(), 16 <= len(digits) <= 19 and luhn(digits))
        elif group == "@":
            before = text[max(done["email"], last_at + 1):at]
            size = len(before) - len(before.rstrip(LOCAL))
            last_at = at
            if size and (m := DOMAIN.match(text, at + 1)):
                take("email", at - size, m.end())
        elif group == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(),
                     8 <= sum(c in string.digits for c in m[0]) <= 15)
        elif group == "://":
            start = at - length + 1
            if start >= done["url"] and (m := USER_AND_HOST.match(text, start)):
                scheme = re.search(r"[A-Za-z][A-Za-z0-9+.-]*$", text[max(0, start - 20):start])
                take("url", start - len(scheme[0]) if scheme else start, m.end())
        elif at + 1 >= done["account"] and (m := VALUE.match(text, at + 1)):
            take("account", m.start(1), m.end(1))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def personal_spans(text: Column | str) -> Column:
    """Spans of personal data in a text column; none in a null text."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True))
                           for span in find_spans(text or "")] for text in texts])
    return spans(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span in the text column by its kind, as in ``[EMAIL]``.

    Where spans of several kinds overlap, all they cover is replaced by the
    kind of the one that begins first.  Other columns, null texts and the
    number and order of columns stay.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for kind, start, end in sorted(find_spans(text or ""), key=lambda s: s[1:]):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)
    return docs.withColumn("text", masked("text"))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, and where it lies."""
    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    found = read_table(spark, data_dir, "documents").select(
        "doc_id", personal_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
