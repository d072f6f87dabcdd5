"""Operators against plain Python versions, over small odd documents."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import corpus_pipeline
from ledgerline.llm import (
    decontamination, jaccard_join, licenses, line_dedup, pii, quality_model, quality_rules, sharding, source_mixing, url_filter,
)

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def rows(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def letter_words(text):
    return LETTERS.findall((text or "").translate(ASCII_LOWER))


def test_near_copies_equal_all_pairs(spark, corpus):
    got, docs, sets = rows(jaccard_join.run_jaccard_join(spark, corpus)), table(spark, corpus, "documents"), {}
    for d in docs:
        words = SPACED.findall((d["text"] or "").translate(ASCII_LOWER))
        sets[d["doc_id"]] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 30


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_class_key(percent):
    import numpy as np
    rng = np.random.default_rng(3)
    for size in (1, 2, 4, 9, 10, 11, 30, 400):
        for _ in range(30):
            tokens = np.unique(rng.integers(0, 2**64, size + size, dtype=np.uint64))
            drop = int(len(tokens) * (100 - percent) / 100)
            a, b = tokens, np.sort(rng.permutation(tokens)[drop:])
            keys = jaccard_join.class_keys([a, b], percent)
            assert set(keys[0].tolist()) & set(keys[1].tolist())
            sketch = jaccard_join.sketches([a, b]).view(np.uint64)
            assert np.bitwise_count(sketch[0] ^ sketch[1]).sum() <= drop


def test_mix_meets_capped_targets(spark, corpus):
    got, docs = rows(source_mixing.run_source_mixing(spark, corpus)), table(spark, corpus, "documents")
    sizes = {d["doc_id"]: len(SPACED.findall(d["text"] or "")) for d in docs}
    total = Counter()
    for d in docs:
        total[d["source"]] += sizes[d["doc_id"]]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, budget = {}, set(order), Fraction(3, 2) * sum(total.values())
    while free:
        level = budget / sum(weight[s] for s in free)
        capped = {s for s in free if weight[s] * level > 2 * total[s]}
        if not capped:
            target |= {s: weight[s] * level for s in free}
            break
        target |= {s: 2 * total[s] for s in capped}
        budget -= sum(2 * total[s] for s in capped)
        free -= capped
    taken = Counter()
    for d in docs:
        r = got[d["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[d["doc_id"]], total[d["source"]]) and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(float(target[d["source"]]))
        taken[d["source"]] += r["taken"]
    for s in total:
        assert abs(taken[s] - target[s]) <= max(5, 0.02 * float(target[s]))
    again = rows(source_mixing.run_source_mixing(spark, corpus))
    assert all(again[i]["taken"] == r["taken"] for i, r in got.items())


def test_sources_with_equal_ratios_share_the_whole_budget(spark):
    totals = spark.createDataFrame([(False, f"s{i}", 100) for i in range(7)], "no_source boolean, source_key string, source_size long")
    targets = source_mixing.fill_targets(source_mixing.cycled_weights(totals, [3, 1, 2]), 1.5, 2)
    assert sum(r["target"] for r in targets.collect()) == pytest.approx(1050)


def test_a_long_document_leaves_no_gap_in_the_mix(spark):
    docs = [(i, "a", "word " * (100_000 if i == 0 else 200)) for i in range(501)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    for seed in range(3):
        mixed = source_mixing.mix_documents(frame, [1], share=0.6, max_epochs=1, seed=seed)
        sizes = [len(r["text"].split()) for r in mixed.select("text").collect()]
        assert abs(sum(sizes) - 120_000) <= 200


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_patterns(spark, corpus):
    got = rows(pii.run_pii(spark, corpus))
    seen = Counter()
    for d in table(spark, corpus, "documents"):
        text, spans = (d["text"] or "") if len(d["text"] or "") < 4000 else None, []
        if text is None:
            continue
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        for kind, pattern, good in (
                ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)):
            found = [m for m in re.finditer(pattern, text) if good(m)]
            assert got[d["doc_id"]][f"n_{kind}"] == len(found)
            seen[kind] += len(found)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in found]
        assert got[d["doc_id"]]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(got[d["doc_id"]]["spans"].split(",")) or not spans
    assert min(seen[k] for k in ("email", "ip", "card", "phone")) > 0


def test_licence_notices(spark, corpus):
    got, names = rows(licenses.run_licenses(spark, corpus)), {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for d in table(spark, corpus, "documents"):
        words, r = letter_words(d["text"]), got[d["doc_id"]]
        places = [(i, name) for phrase, name in names.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({n for _, n in places}))
        assert {n for _, n in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


@pytest.mark.parametrize("text, freedom, names", [
    ("MIT", 1.0, {"mit"}), ("GPL-2.0-only OR MIT", 1.0, {"mit", "gpl"}), ("MIT AND GPL-3.0-or-later", 0.3, {"mit", "gpl"}),
    ("MIT OR Apache-2.0 AND GPL-2.0-only", 1.0, {"mit", "apache", "gpl"}), ("(MIT OR Apache-2.0) AND GPL-2.0-only", 0.3, {"mit", "apache", "gpl"}),
    ("GPL-2.0-only WITH Classpath-exception-2.0", 0.5, {"gpl"}), ("", 0.0, set()), ("(MIT", 1.0, {"mit"}), ("MIT AND", 1.0, {"mit"}), (") OR", 0.0, set()),
])
def test_licence_expressions(text, freedom, names):
    assert licenses.evaluate(text) == (freedom, names)


def test_line_dedup_keeps_one_copy_of_every_passage(spark, corpus):
    docs = {d["doc_id"]: d["text"] or "" for d in table(spark, corpus, "documents")}
    got = rows(line_dedup.run_line_dedup(spark, corpus))
    first = {}
    for i in sorted(docs):
        for line in docs[i].split("\n"):
            first.setdefault(line, i)
    kept = {line for r in got.values() for line in r["text"].split("\n")}
    assert kept >= set(first) - {""}  # no text is lost
    for i, text in docs.items():
        left = got[i]["text"].split("\n")
        for line in text.split("\n"):
            if len(line.split()) >= 50 and first[line] < i:
                assert line not in left
        if not got[i]["n_deleted"]:
            assert got[i]["text"] == text


def cleaned(spark, *texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [tuple(r) for r in line_dedup.dedup_lines(frame).select("row.doc_id", "clean_text", "n_deleted").orderBy("doc_id").select(
        "clean_text", "n_deleted").collect()]


def test_a_passage_goes_although_its_middle_stands_alone_earlier(spark):
    for i in range(6):
        a, b, c, x, y = (" ".join(f"{name}{i}w{j}" for j in range(30)) for name in "abcxy")
        texts = [f"{x}\n{b}\n{y}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}", f"{x}{i}\n{a}\n{b}\n{c}\n{y}{i}"]
        assert cleaned(spark, *texts) == [(texts[0], 0), (texts[1], 0), ("", 3), (f"{x}{i}\n{y}{i}", 3)]


def test_repeats_below_the_least_length_stay(spark):
    shared = [" ".join(f"s{i}w{j}" for j in range(30)) for i in range(12)]
    texts = [f"{' '.join(f'{side}{i}w{j}' for j in range(30))}\n{line}" for i, line in enumerate(shared) for side in "ab"]
    assert cleaned(spark, *texts) == [(text, 0) for text in texts]


def test_a_passage_inside_a_longer_line_goes(spark):
    passage = " ".join(" ".join(f"p{i}w{j}" for j in range(12)) + "." for i in range(5))
    texts = [f"First one. {passage} It ends here.\nLast line.", f"Another start! {passage} And goes on.\n{passage}"]
    assert cleaned(spark, *texts) == [(texts[0], 0), ("Another start! And goes on.", 2)]


def test_shards_match_the_mixture(spark, corpus):
    docs = {d["doc_id"]: d for d in table(spark, corpus, "documents")}
    got = rows(sharding.run_sharding(spark, corpus))
    shards, source = defaultdict(list), defaultdict(Counter)
    for i, r in got.items():
        raw = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        shards[r["shard"]].append(r["slot"])
    assert set(shards) == set(range(40)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    frame = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "source")
    for r in sharding.interleave(frame, 3).select("row.source", "shard").collect():
        source[r["source"]][r["shard"]] += 1
    assert all(max(n[s] for s in range(3)) - min(n[s] for s in range(3)) <= 2 for n in source.values())


def test_url_rules(spark, corpus):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    got = rows(url_filter.run_url_filter(spark, corpus), "page_id")
    for p in table(spark, corpus, "pages"):
        rest = (p["url"] or "").partition("://")[2]
        host = re.split("[/?#]", rest, maxsplit=1)[0].translate(ASCII_LOWER)
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        fits = sorted(((len(h + q), h + q, v) for (h, q), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(q)), reverse=True)
        expected = (fits[0][1], fits[0][2]) if fits else (None, "allow")
        r = got[p["page_id"]]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *expected)


def test_bloom_cascade_is_exact(spark):
    universe = spark.range(3000).selectExpr("concat('k', id) as key")
    cascade = url_filter.BloomCascade(universe.where("cast(substr(key, 2) as int) % 7 = 0"), universe)
    found = {r["key"] for r in universe.where(cascade.holds(universe["key"])).collect()}
    assert found == {f"k{i}" for i in range(0, 3000, 7)} and len(cascade.levels) > 1


def test_contamination_equals_plain_search(spark, corpus):
    windows = defaultdict(set)
    for item in table(spark, corpus, "benchmark"):
        words = letter_words(item["text"])
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item["item_id"]))
    got, n_bad = rows(decontamination.run_decontamination(spark, corpus)), 0
    for d in table(spark, corpus, "documents"):
        words, hit, items = letter_words(d["text"]), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if found := windows.get(tuple(words[i:i + width])):
                    hit |= set(range(i, i + width))
                    items |= found
        r, bad = got[d["doc_id"]], bool(hit) and 20 * len(hit) >= len(words)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(items), digest, bad)
        n_bad += bad
    assert n_bad >= 12


def test_quality_measures(spark, corpus):
    got = rows(quality_rules.run_quality_rules(spark, corpus))
    for d in table(spark, corpus, "documents"):
        text = d["text"] or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if times[g] > 1 for j in range(i, i + 3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[d["doc_id"]]
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


def test_certified_cutoffs_match_the_binomial(spark):
    from math import comb
    for n, share, doubt in ((0, 0.05, 0.05), (58, 0.05, 0.05), (59, 0.05, 0.05), (500, 0.02, 0.01), (3000, 0.01, 0.001)):
        got = spark.range(1).select(quality_rules.most_failures(quality_rules.F.lit(n).cast("long"), share, doubt).alias("k")).first()["k"]
        total, best = 0.0, -1
        for k in range(int(n * share) + 1):
            total += comb(n, k) * share**k * (1 - share)**(n - k)
            best = k if total <= doubt else best
        assert got == best


def test_a_hundred_good_labels_certify_the_rules(spark):
    # Made-up texts: 100 good ones and 12 bad ones per language, each bad by another rule, and a language with few labels.
    clean = " ".join(f"word{i}" for i in range(80))
    bad = [clean + " #" * 40, clean.upper(), clean + " ?!" * 30]
    docs = [(f"{lang}{i}", lang, clean if i < good else bad[i % 3]) for lang, good in (("en", 100), ("de", 100), ("fr", 20)) for i in range(good + 12)]
    labels = [(i, int(text == clean)) for i, _, text in docs]
    kept = quality_rules.keep_good(spark.createDataFrame(docs, "doc_id string, lang string, text string"),
                                   spark.createDataFrame(labels, "doc_id string, quality int"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, lang, text in docs if text == clean or lang == "fr"}


def test_repeated_rows_count_as_one_label(spark):
    # Made-up texts: 40 good documents are too few to certify a cutoff, however often their rows repeat.
    clean = " ".join(f"word{i}" for i in range(80))
    docs = [(i, "en", clean if i < 40 else clean.upper()) for i in range(50)] * 3
    labels = [(i, int(i < 40)) for i in range(50)] * 2
    kept = quality_rules.keep_good(spark.createDataFrame(docs, "doc_id int, lang string, text string"), spark.createDataFrame(labels, "doc_id int, quality int"))
    assert kept.count() == len(docs)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_contaminated_documents_go_whatever_their_columns_are_called(spark):
    # Made-up texts.
    item = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"so {item} ends"), (2, "clean"), (3, None)], "id int, body string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(7, item)], "item_id int, text string"), key="id", text="body")
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_quality_model_tells_classes_apart(spark):
    docs = [(i, ("river stone wandering through quiet valleys " + str(i) + " ") * (i % 5 + 3) if i % 2 else "BUY!! NOW!! $$$ ### " * (i % 7 + 2)) for i in range(400)]
    scored = quality_model.described(spark.createDataFrame(docs, "doc_id long, text string"))
    model = quality_model.fit(scored.where("doc_id < 200"), quality_model.F.col("doc_id") % 2)
    found = rows(quality_model.score(scored.where("doc_id >= 200"), model))
    assert sum((r["score"] >= 0.3) == bool(i % 2) for i, r in found.items()) >= 195


def test_quality_model_scores_odd_documents(spark, corpus):
    got = rows(quality_model.run_quality_model(spark, corpus))
    assert len(got) == spark.read.parquet(f"{corpus}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())


def test_empty_tables_give_empty_results(spark, empty_corpus):
    for run in (quality_model.run_quality_model, jaccard_join.run_jaccard_join, source_mixing.run_source_mixing, pii.run_pii, licenses.run_licenses,
                line_dedup.run_line_dedup, sharding.run_sharding, url_filter.run_url_filter, decontamination.run_decontamination,
                quality_rules.run_quality_rules, corpus_pipeline.run):
        assert run(spark, empty_corpus).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    docs = docs.unionAll(docs.limit(5))  # repeated rows
    for _, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, docs, corpus)
        assert kept.columns == docs.columns and 0 < kept.count()
    assert corpus_pipeline.run(spark, corpus).columns == [*docs.columns, "shard", "slot"]


def test_a_repeat_that_overlaps_its_first_copy_stays(spark):
    sentence = " ".join(f"w{i}" for i in range(9)) + " end."
    six, twelve = " ".join([sentence] * 6), " ".join([sentence] * 12)
    assert [text for text, _ in cleaned(spark, six)] == [six]
    assert [text.split() for text, _ in cleaned(spark, twelve, six)] == [(sentence + " ").split() * 5, []]


def test_account_numbers_end_with_their_format():
    # Numbers and secrets are made up for the test; the IBAN is the usual documentation example.
    anchors = pii.automaton()
    spans = lambda text, kind: [text[a:b] for a, b in pii.find_spans(text, anchors)[kind]]
    assert spans("account no 12345678 PLEASE CALL ME NOW", "account") == ["12345678"]
    assert spans("Account No: 12345678, aCCount number 99-88 77 66.", "account") == ["12345678", "99-88 77 66"]
    assert spans("IBAN DE89 3704 0044 0532 0130 00 PLEASE PAY", "account") == ["DE89 3704 0044 0532 0130 00"]
    assert spans("iban DE88370400440532013000 no", "account") == [] and spans("passport C1234567x", "account") == []
    assert spans('API_KEY = "abcdef0123456789", token: short', "secret") == ["abcdef0123456789"]
    assert spans("x" * 50_000 + " Konto 123456 " + "9" * 50_000, "account") == ["123456"]


@pytest.mark.parametrize("name, family, freedom", [
    ("CC-BY-NC-ND-4.0", "cc-by-nc-nd", 0.1), ("CC-BY-4.0", "cc-by", 0.9), ("CC-BY-SA-3.0", "cc-by-sa", 0.5), ("MITRE", "mitre", 0.0),
    ("MIT", "mit", 1.0), ("MIT-0", "mit", 1.0), ("GPL-3.0-or-later", "gpl", 0.3), ("Apache-2.0", "apache", 1.0)])
def test_licence_families_are_whole_identifiers(name, family, freedom):
    assert licenses.evaluate(name) == (freedom, {family})
