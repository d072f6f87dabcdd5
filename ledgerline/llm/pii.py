"""Find personal data in texts: anchors first, then local parsers that expand them.

One Aho-Corasick automaton finds every at-sign, web scheme and identifier cue of a text, and
one scan finds its digit runs. Small parsers then grow each anchor to exact boundaries and
check it: address parts, digit counts, ranges and check digits. Time is linear in the text,
however long its words are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: `login` is a url with a user name before its host, `account` the number after a cue such as "iban",
#: `secret` the value given to a name such as "password".
KINDS = (*BASE_KINDS, "login", "account", "secret")

CUES = ("iban", "ssn", "passport", "account no", "account number", "konto", "tax id", "customer id")
SECRET_CUES = ("password", "passwd", "token", "secret", "api key", "api_key", "apikey")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
# Each number starts its run: a digit that follows one of the same run was already taken.
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER = re.compile(r"[^\s/?#@]+@[^\s/?#@]+")
CUE_END = re.compile(r"[ :#.]{1,3}")
NUMBER = re.compile(r"(?:[0-9](?:[ -]?[0-9]){5,17}|[A-Z]{1,2}[0-9]{6,12})(?![0-9A-Za-z])")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[0-9A-Za-z]){11,30}")
SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([^\s"'<>]{8,})""")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word in ("@", "://", *CUES, *SECRET_CUES):
        found.add_word(word, word)
    found.make_automaton()
    return found


def email_at(text: str, at: int, after: int) -> tuple[int, int] | None:
    """The address around the at-sign, starting at `after` at the earliest."""
    start = at
    while start > after and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end()) if start < at and domain else None


def account_at(text: str, at: int) -> tuple[int, int] | None:
    """The number after a cue: an IBAN whose check digits are right, else digits or a short code."""
    if not (gap := CUE_END.match(text, at)):
        return None
    start = gap.end()
    if iban := IBAN.match(text, start):
        # Words may follow, so the longest valid end counts.
        for end in range(iban.end(), start + 14, -1):
            if text[end - 1] != " " and not text[end:end + 1].isalnum():
                code = text[start:end].replace(" ", "")
                if len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                    return start, end
    number = NUMBER.match(text, start)
    return number.span() if number else None


def find_spans(text: str, anchors) -> dict[str, list[tuple[int, int]]]:
    """Spans per kind, in text order. Spans of one kind never overlap."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    mail_end = 0
    for end, word in anchors.iter(text.translate(LOWER)):
        if word == "@":
            if span := email_at(text, end, mail_end):
                found["email"].append(span)
                mail_end = span[1]
            continue
        if word == "://":
            match = USER.match(text, end + 1)
            kind, span = "login", match and match.span()
        elif word in SECRET_CUES:
            match = SECRET.match(text, end + 1)
            kind, span = "secret", match and match.span(1)
        else:
            kind, span = "account", account_at(text, end + 1)
        if span and (not found[kind] or span[0] >= found[kind][-1][1]):
            found[kind].append(span)
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found["phone"].append(m.span())
    return found


def written(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, span counts of the base kinds, a digest of those spans, and all spans.

    Spans are kind:start:end in characters, end exclusive. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = automaton()
        for batch in batches:
            found = [find_spans(body, anchors) for body in batch["body"]]
            out = {key: batch[key]} | {f"n_{kind}": [len(x[kind]) for x in found] for kind in BASE_KINDS}
            out["base_sha256"] = [hashlib.sha256(written(x, BASE_KINDS).encode()).hexdigest() for x in found]
            out["spans"] = [written(x, KINDS) for x in found]
            yield pd.DataFrame(out)

    kind = rows.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    return rows.mapInPandas(scan, f"`{key}` {kind}, {counts}, base_sha256 string, spans string")


def run_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))
