import random

import pytest

WORDS = "the of and Thing wandel über été naïve river stone a b c lantern quick MIT license window".split()
# Personal data and notices are made up for the tests.
LINES = ["Write to a.b+c@mail.example.com or x@y@z.org, +49 (30) 123-4567 now.", "Card 4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256.",
         "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0", "GNU General Public License, MIT License; mit license",
         "!!!??? ### $$$ %%%", "\t \x0b ", "", "@", "1.2.3.4.5.6.7.8", "http://joe:pw@host.example.org/x"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Tables of small odd documents: nulls, empty and long texts, copies, clashing column names."""
    rng = random.Random(5)
    items = [prose(rng, n) for n in (40, 13, 20, 5, 1)] + [None, "", "..."]
    texts = [None, "", "   \n\t", "one", "One two", "one TWO", prose(rng, 20000), "a " * 3000, "é" * 5000]
    texts += [prose(rng, rng.randrange(5, 300)) for _ in range(60)]
    texts += ["\n".join(rng.sample(LINES, 4) + [prose(rng, 30)]) for _ in range(30)]
    texts += [f"{prose(rng, 60)} {rng.choice(items[:4])} {prose(rng, 60)}" for _ in range(12)]
    for base in [t for t in texts[9:30]]:
        words = base.split(" ")
        texts += [base, " ".join(words[:-1]), " ".join(["new", *words[1:]]), " ".join(words[:9] + ["x", "y"] + words[9:])]
    shared = prose(rng, 70)
    texts += [f"{prose(rng, 20)}\n{shared}\n{prose(rng, 20)}" for _ in range(8)]
    docs = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", "s3", "é", None]), 7, "x", i) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, size int, row string, n_words long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0) if i % 9 else None, 0) for i in range(0, len(docs), 2)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.net/fr", "x://example.com/de/9?q", "http://example.com/de", "http://org/fr/", "http://m.org/fr/a#b",
            "http://net", "http://badnet/x", None, "", "no scheme/net/", "://net/", "http://notexample.com/de/", "a://b://net/"]
    spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_corpus(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "benchmark", "labels", "pages"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder
