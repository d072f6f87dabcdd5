"""Find licence notices in texts and say which licences they name and how free they are.

An Aho-Corasick automaton runs over the text's words and finds notice phrases and SPDX tags
in one pass. The expression after a tag, such as `(MIT OR Apache-2.0) AND GPL-2.0-only WITH
Classpath-exception-2.0`, is evaluated with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

#: Phrases counted as notices, and the licence each names.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases that only add a licence name.
PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9.+:-]+)")
BINDING = {"or": 1, "and": 2, "with": 3}

#: How freely a text may be reused: 1 on notice alone, lower the more conditions apply.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc0": 1.0, "cc-by": 0.9,
           "cc-by-sa": 0.5, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.1, "cc-by-nc-nd": 0.1, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "reserved": 0.0}

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def family(name: str) -> str:
    """Licence family of an SPDX id: apache for Apache-2.0, gpl for GPL-3.0-or-later."""
    name = name.lower()
    return next((f for f in sorted(FREEDOM, key=len, reverse=True) if f"{name}-".startswith(f"{f}-")), name)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Freedom of an expression, and the licences in it.

    `or` lets the reader choose the freer side, `and` binds to the stricter, and an exception
    (`with`) makes a licence as free as a weak copyleft at least. Reading stops at the first
    token that cannot follow; what was complete until then counts.
    """
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((max(left[0], 0.5), left[1]))
        else:
            values.append(((max if sign == "or" else min)(left[0], right[0]), left[1] | right[1]))

    at, operand = 0, False  # operand: whether the last token completed one
    while token := TOKEN.match(expression, at):
        word, at = token[1], token.end()
        sign = word.lower()
        if word == "(" and not operand:
            waiting.append(word)
        elif word == ")" and operand and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif sign in BINDING and operand:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[sign]:
                apply()
            waiting.append(sign)
            operand = False
        elif sign not in BINDING and word not in "()" and not operand:
            name = family(word)
            values.append((FREEDOM.get(name, 0.0), {name}))
            operand = True
        else:
            break
    if not operand and waiting and waiting[-1] in BINDING:
        waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else (0.0, set())


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, phrases) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in phrases.iter(line)]
    notices = [(start, phrase) for start, phrase in hits if phrase in NOTICES]
    base = {NOTICES[phrase] for _, phrase in notices}
    labels = base | {PHRASES[phrase] for _, phrase in hits if phrase in PHRASES}
    scores = [FREEDOM[label] for label in labels]
    if any(phrase == TAG for _, phrase in hits):
        for tag in EXPRESSION.finditer(text):
            freedom, names = evaluate(tag[1])
            labels |= names
            scores.append(freedom)
    places = [line.count(" ", 0, start) for start in {min(notices)[0], max(notices)[0]}] if notices else []
    return (len(words), len(notices), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0))


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices per row. Null and empty texts have no words and no notice.

    first_word and last_word are the word positions, from 0, of the first and last notice;
    score is the freedom under the strictest notice or expression, 0 without any.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("body"))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = automaton()
        for batch in batches:
            found = pd.DataFrame([scan_text(body, phrases) for body in batch["body"]], columns=names, dtype=object)
            found.insert(0, key, batch[key].array)
            yield found

    return rows.mapInPandas(scan, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_words bigint, n_base bigint, "
                                  "first_word bigint, last_word bigint, base_labels string, labels string, score double")


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
