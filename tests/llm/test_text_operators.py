"""Text corpus operators on small rows, against brute force, round trips and held-out rows.

All texts, chat turns, URLs and credentials here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm import (
    chat, codewords, components, cotraining, divergence, mixing, secret_scan, simhash, spaced_seeds,
    toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and house river stone walks under green light over many small winter roads".split(),
         "de": "der und nicht schön über straße wächst ganz kleine vögel grün dorf heute wieder zwölf".split()}


def prose(rng: random.Random, lang: str = "en", n: int = 80) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(k, t, lang, "a", len(t or "")) for k, t in enumerate(texts)], DOCS)


def slow_print(text: str) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, n=300)
    texts = [None, "", "  \n", "ONE two", "one TWO", base, base]
    for _ in range(40):
        words = base.split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    texts += [prose(rng) for _ in range(20)]
    rows = {r["doc_id"]: r for r in simhash.near_copies(table(spark, texts)).collect()}
    prints = [slow_print(t or "") for t in texts]
    assert [rows[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(texts)))
    for _ in texts:  # smallest reachable id, by repeated passes
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [rows[k]["component_id"] for k in range(len(texts))] == group


def test_crowds_are_linked_like_small_groups(spark, monkeypatch):
    rng = random.Random(2)
    start = rng.getrandbits(62)
    values = {start ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(9) for b in range(9) for c in range(5)}
    prints = spark.createDataFrame([(v,) for v in values], "print long")

    def groups():
        found = components.connected(simhash.close_links(prints)).collect()
        return {r["node"]: r["component"] for r in found}

    direct = groups()
    monkeypatch.setattr(simhash, "CROWD", 3)
    assert groups() == direct and len(direct) == len(values)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(3)
    passage = [f"w{k}" for k in range(30)]
    changed = [*passage]
    changed[10] = changed[21] = "other"
    texts = [prose(rng) + " " + " ".join(passage).upper(), " ".join(changed), " ".join(passage[:9]), prose(rng), None, ""]
    benchmark = spark.createDataFrame([(5, " ".join(passage)), (6, "too short"), (7, None)], "item_id long, text string")
    docs = table(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["equal_words"] for r in spaced_seeds.leaks(docs, benchmark).collect()}
    assert found == {(0, 5): 30, (1, 5): 28}
    kept = spaced_seeds.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}


def test_every_overlap_that_counts_is_found():
    # Longer overlaps consist of parts of 15 to 29 words, one of which has as few different words.
    for length, different in ((15, 3), (20, 4), (25, 5)):
        for places in itertools.combinations(range(length), different):
            assert any(all(at + k not in places for k in mask)
                       for mask in spaced_seeds.MASKS for at in range(length - mask[-1])), places


def test_leaks_with_scattered_changes_and_short_items(spark):
    passage = [f"w{k}" for k in range(60)]
    changed = ["other" if k % 6 == 5 else word for k, word in enumerate(passage)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, "What is nine times seven?")], "item_id long, text string")
    docs = table(spark, [" ".join(changed), "so what is nine times seven then", "what is nine times eight then"])
    found = {(r["doc_id"], r["item_id"]): r["equal_words"] for r in spaced_seeds.leaks(docs, benchmark).collect()}
    assert found == {(0, 1): 50, (1, 2): 5}


def test_mix_reaches_weights_and_passes_shortages_to_siblings(spark):
    rows = [(k, "w " * 10, "en", source, 20) for k, source in enumerate(["a"] * 300 + ["b"] * 100 + ["c"] * 10)]
    docs = spark.createDataFrame(rows, DOCS)
    domains = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "y")], "source string, domain string")
    weights = spark.createDataFrame([("x", None, None, 1.0), ("y", None, None, 3.0)],
                                    "domain string, lang string, source string, weight double")
    mixed = mixing.mix(docs, domains, weights, tokens=2000, max_epochs=2)
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 500 and 1500 words; c can give 200 in two epochs, so b fills the other 1300.
    assert got == {"a": 50, "b": 130, "c": 20}
    again = {tuple(r) for r in mixing.mix(docs, domains, weights, 2000, 2).select("doc_id", "epoch").collect()}
    assert again == {tuple(r) for r in mixed.select("doc_id", "epoch").collect()}
    assert mixing.mix(docs.limit(0), domains, weights).count() == 0


def test_toxicity_on_unseen_documents(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for k in range(400):
        words = prose(rng).split()
        if k % 4 == 0:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["zorgle", "blarg", "snorp"])
        texts.append(" ".join(words))
        labels.append((k, int(k % 4 == 0)))
    seen = spark.createDataFrame([row for row in labels if row[0] < 300], "doc_id long, toxic int")
    docs = table(spark, [*texts, None, ""])
    model = toxicity.fit_toxicity(docs, seen)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    right = sum((scores[k] >= 0.7) == bool(toxic) for k, toxic in labels[300:])
    assert right >= 95 and 0 <= scores[400] < 0.7 and 0 <= scores[401] < 0.7


@pytest.mark.parametrize("space, ordinary, toxic", [
    (" ", "привет приятель приходит природа прибор пример".split(), ["придурок"]),
    ("", list("今天我们在河边走路看见很多小船和老树"), ["笨蛋"])])
def test_toxicity_beyond_latin_letters(spark, space, ordinary, toxic):
    rng = random.Random(17)
    texts = [rng.choices(ordinary, k=80) for _ in range(400)]
    for words in texts[::4]:
        for _ in range(6):
            words[rng.randrange(80)] = rng.choice(toxic)
    docs = table(spark, [space.join(words) for words in texts])
    seen = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, seen)
    scores = [r[0] for r in docs.where("doc_id >= 300").orderBy("doc_id").select(
        toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert sum((score >= 0.7) == (k % 4 == 0) for k, score in enumerate(scores)) >= 95


def test_toxicity_knows_every_frequent_word(spark):
    rng = random.Random(14)
    words = [f"w{k}" for k in range(900)]
    docs = table(spark, [" ".join(rng.sample(words, 900)) for _ in range(40)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert len(model.vocabulary.numbers) == 900 and len(model.words) == 901


def test_secrets(spark):
    key = "AKIA" + "Z7Q2" * 4  # made up
    texts = [f'x token = "abcdefgh1" {key}', "é password: short", "0123456789abcdef" * 2, None, "",
             "key q8ZrT1xPv0LmN4sKd7WyB3hJ end"]
    rng = random.Random(8)
    docs = table(spark, texts + [" ".join("_".join(rng.choices(WORDS["en"], k=3)) for _ in range(20)) for _ in range(60)])
    model = secret_scan.fit_randomness(secret_scan.labelled_runs(docs.where("doc_id >= 6")))
    found = [[tuple(s) for s in r[0]] for r in
             docs.orderBy("doc_id").select(secret_scan.secret_spans(F.col("text"), model)).collect()]
    assert found[:6] == [[("assign", 2, 20), ("access", 22, 42)], [], [("hex", 0, 32)], [], [], [("random", 4, 28)]]
    assert not any(found[6:])
    clean = docs.orderBy("doc_id").select(secret_scan.redact(F.col("text"), model)).collect()
    assert clean[2][0] == "[secret]" and clean[3][0] is None and clean[5][0] == "key [secret] end"


def test_keys_joined_to_words_and_to_other_secrets(spark):
    rng = random.Random(15)
    docs = table(spark, [" ".join("-".join(rng.choices(WORDS["en"], k=6)) for _ in range(20)) for _ in range(60)])
    model = secret_scan.fit_randomness(secret_scan.labelled_runs(docs))
    key, access = "q8ZrT1xPv0LmN4sKd7WyB3hJ", "AKIA" + "Z7Q2" * 4  # made up
    words = "house-river-stone-walks-under-green-light-over-"
    assert secret_scan.find_spans(f"{words}{key}-many-small-roads", model) == [("random", len(words), len(words) + 24)]
    assert secret_scan.find_spans(f"{access}/{key}", model) == [("access", 0, 20), ("random", 20, 45)]
    assert secret_scan.find_spans(words + words, model) == []


def test_languages_on_unseen_documents(spark):
    rng = random.Random(5)
    rows = [(k, prose(rng, lang, 30), lang, "a", 0) for k in range(80) for lang in ("en", "de")]
    model = codewords.fit_codewords(spark.createDataFrame(rows, DOCS))
    assert all(model.predict(prose(rng, lang, 12))[0] == lang for lang in ("en", "de") for _ in range(20))
    assert [model.predict(t)[0] for t in (None, "", "12 ?!")] == ["und"] * 3
    code = codewords.code_of(9)
    assert {int((a != b).sum()) for k, a in enumerate(code) for b in code[:k]} == {8}


def test_chat_layouts_and_round_trip(spark):
    records = ['{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":"b"}],"id":3}',
               '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}',
               '{"instruction":"a","output":"b"}', '{"prompt":"a","response":"b"}']
    frame = spark.createDataFrame([(r,) for r in [*records, '{"unknown": 1}', None]], "record string")
    turns = [[tuple(t) for t in r[0]] for r in frame.select(chat.canonical_turns(F.col("record"))).collect()]
    assert turns == [[("user", "a"), ("assistant", "b")]] * 4 + [[], []]
    for text in ("", "<|im_end|>", r"<\|im_end|>", r"<\\|x", "a\nb<|", "\\n"):
        for role in ("assistant", "odd\nrole\\n<|"):
            formatted, start, end = chat.write_turn(role, text)
            assert chat.read_turn(formatted) == (role, text)
            assert formatted.count(chat.START) == formatted.count(chat.END) == 1
            assert chat.unescape(formatted[start:end]) == (text if role == "assistant" else "")


def test_every_chat_record_gives_turns_or_a_reason(spark):
    read = {  # made-up records
        '{"messages":[{"role":"user","content":[{"type":"text","text":"a"},"b"]}],"prompt":"ab"}': [("user", "ab")],
        '{"system":"s","conversations":[{"from":"human","value":"a"}]}': [("system", "s"), ("user", "a")],
        '{"prompt":"a","response":7}': [("user", "a"), ("assistant", "7")],
        '{"role":"user","text":null}': [("user", "")],
        r'{"role":"user","text":"\ud83d|\ud83d\ude00"}': [("user", "?|\U0001f600")],
    }
    unread = {
        None: "not JSON", "": "not JSON", "{broken": "not JSON", "[" * 100_000: "not JSON", '"text"': "unknown layout",
        '{"messages":["hi",{"role":"user","content":"a"}]}': "a turn is no object",
        '{"messages":[{"role":"user","content":[{"type":"image"}]}]}': "a part has no text",
        '{"messages":[]}': "unknown layout", '{"prompt.x":1,"response":2}': "'prompt'",
    }
    frame = spark.createDataFrame([(r,) for r in [*read, *unread]], "record string")
    got = {r["record"]: r["own"] for r in frame.select("record", chat.read_records(F.col("record")).alias("own")).collect()}
    for record, turns in read.items():
        assert ([tuple(t) for t in got[record]["turns"]], got[record]["problem"]) == (turns, None)
    for record, reason in unread.items():
        assert got[record]["turns"] == [] and got[record]["problem"].startswith(reason)
        assert (got[record]["layout"] is None) == (reason == "not JSON")


def test_common_words_do_not_depend_on_the_division_of_texts(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").where("text is not null and lang is not null")
    found = [divergence.frequent_words(texts.select("text", "lang").repartition(n)) for n in (1, 60)]
    references = [divergence.references(texts.repartition(n)) for n in (1, 60)]
    assert {lang: own.places for lang, own in references[0].items()} == {lang: own.places for lang, own in references[1].items()}
    assert max(len(words) for part in found for words in part.values()) <= 1 / (0.9 * divergence.COMMON_SHARE - 1 / divergence.KEPT_WORDS)


def test_many_url_rules_are_joined_without_broadcast(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.example.org/x"), (2, "http://poker.test/"), (3, None)], "page_id long, url string")
    rules = url_rules.rule_table(spark, [url_rules.site_rule("example.org/", "block"), url_rules.word_rule("poker")])
    few = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()), key=str)
    monkeypatch.setattr(url_rules, "FEW_RULES", 1)
    assert sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()), key=str) == few
    assert [row[-1] for row in few] == ["block", "block", "allow"]


def test_url_rules_equal_checking_every_rule(spark):
    rules = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("shop.org/en/1", "block"),
             url_rules.word_rule("casino")]
    urls = ["http://A.Shop.ORG/en/12?x", "https://shop.org", "http://my-casino.net/", "http://casinos.net/",
            "http://notshop.org/en/1", None, "no scheme", "http://shop.org/en/1#a", "http://shop.org/en/1#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert len(got) == len(urls)
    for row in got.values():
        fits = [r for r in rules if re.search(r[3], row["host"] + row["path"])]
        best = max(fits, key=lambda r: r[2], default=(None, "allow"))
        assert (row["rule"], row["verdict"]) == best[:2]


def test_quality_measures(spark):
    rng = random.Random(6)
    docs = table(spark, [prose(rng) for _ in range(60)] + ["| # $ % " * 60 + prose(rng, n=20), None, "same line\nsame line\n"])
    known = divergence.references(docs)
    rows = docs.select("doc_id", divergence.quality(F.col("text"), F.col("lang"), known).alias("q")).select(
        "doc_id", "q.*").orderBy("doc_id").collect()
    assert sum(r["kept"] for r in rows[:60]) >= 57 and not any(r["kept"] for r in rows[60:])
    assert (rows[62]["n_words"], rows[62]["word_chars"], rows[62]["n_dup_lines"]) == (4, 16, 1)
    assert divergence.repeated_words(list("abcdeabcdex")) == 10 and divergence.repeated_words(list("abcdef")) == 0
    assert divergence.repeated_words(list("aaaaaa")) == 6


def test_quality_of_small_languages(spark, monkeypatch):
    rng = random.Random(16)
    large = " ".join([prose(rng, n=1000)] * 100)
    docs = table(spark, [large] * 10).union(table(spark, [prose(rng, "de") for _ in range(8)], "de"))

    def kept():
        judged = divergence.quality(F.col("text"), F.col("lang"), divergence.references(docs))
        return [r[0]["kept"] for r in docs.where("lang = 'de'").select(judged).collect()]

    assert all(kept())  # too little text for a reference
    monkeypatch.setattr(divergence, "LANGUAGE_CHARACTERS", 3000)
    assert set(divergence.references(docs)) == {"en", "de"} and all(kept())


@pytest.mark.parametrize("labelled", [True, False])
def test_co_training(spark, labelled):
    rng = random.Random(7)
    docs = table(spark, [prose(rng) if k % 3 else prose(rng).upper() + "!!" for k in range(200)] + [None])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100 if labelled else 0)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in cotraining.quality_scores(docs, labels).collect()}
    assert len(rows) == 201 and all(0 <= r["score"] <= 1 for r in rows.values())
    if labelled:
        assert sum(rows[k]["kept"] == (k % 3 > 0) for k in range(100, 200)) >= 95


def test_rare_toxic_words_are_known(spark):
    rng = random.Random(19)
    rare = {toxic: [f"{'odd' if toxic else 'plain'}{k}x" for k in range(60)] for toxic in (0, 1)}
    texts = []
    for k in range(600):  # each rare word is in about 12 labelled documents
        words = prose(rng).split()
        for place in rng.sample(range(80), 4):
            words[place] = rng.choice(rare[k % 2])
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), labels)
    assert sum((model.score(text) >= 0.7) == (k % 2 == 1) for k, text in enumerate(texts[400:])) >= 190


def test_probabilities_equal_a_direct_calculation(spark, monkeypatch):
    for name, value in (("FEW", 1), ("RARE", 1), ("TELLING_WORD", 0), ("TELLING_PAIR", 0)):
        monkeypatch.setattr(toxicity, name, value)
    texts, others = {1: ["a b a c", "c b b", "a d"], 0: ["a b c d", "b d c", "c a"]}, ["d d a b", "c"]
    rows = [(text, toxic) for toxic in texts for text in texts[toxic]]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    corpus = spark.createDataFrame([(t,) for t, _ in rows] + [(t,) for t in others], "text string")
    vocabulary = toxicity.known_words(labelled)
    model = toxicity.kneser_ney(vocabulary, toxicity.count_pairs(corpus, labelled, vocabulary))
    triples = {name: {t for text in found for w in [["", "", *text.split()]] for t in zip(w, w[1:], w[2:])}
               for name, found in ((1, texts[1]), (0, texts[0]), (2, [t for t, _ in rows] + others))}
    pairs = {name: {t[1:] for t in found} for name, found in triples.items()}

    def chance(toxic, first, word):
        d, own = toxicity.DISCOUNT, pairs[toxic]
        shared = (sum(w == word for _, w in pairs[2]) + 1) / (len(pairs[2]) + 5)
        lower = (max(sum(w == word for _, w in own) - d, 0) + d * len({w for _, w in own}) * shared) / len(own)
        total = sum(t[1] == first for t in triples[toxic])
        times, types = sum(t[1:] == (first, word) for t in triples[toxic]), sum(f == first for f, _ in own)
        return (max(times - d, 0) + d * types * lower) / total if total else lower

    for first, word in itertools.product(["", *"abcd"], "abcd"):
        number = vocabulary.numbers.get(first.encode(), 0) * vocabulary.size + vocabulary.numbers[word.encode()]
        want = math.log(chance(1, first, word) / chance(0, first, word))
        assert abs(model.ratios(np.array([number]))[0] - want) < 1e-9, (first, word)


def test_text_around_an_overlap_never_hides_it():
    rng = random.Random(20)
    for _ in range(400):
        item = np.arange(rng.randrange(5, 45))
        words = np.where(np.array([rng.random() < rng.choice([0.1, 0.3]) for _ in item]), -1, item)
        found = spaced_seeds.best_overlap(words, item, 0)
        stretches = [(int((words[a:b] == item[a:b]).sum()), b - a) for a in range(len(item)) for b in range(a + 1, len(item) + 1)]
        most = max((same for same, length in stretches if 5 * same >= 4 * length), default=0)
        assert (found[0] if found else 0) == (most if most >= min(12, len(item)) else 0)
        if found:
            same, length, start = found
            assert 5 * same >= 4 * length and (words[start:start + length] == item[start:start + length]).sum() == same


def test_leaks_before_loose_copies_and_tiny_items(spark):
    passage = [f"w{k}" for k in range(60)]
    loose = ["other" if k % 4 == 3 else word for k, word in enumerate(passage)]
    docs = table(spark, [" ".join(passage[:20] + loose[20:]), "yes of course", "Yes"])
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, "Yes.")], "item_id long, text string")
    assert {(r[0], r[1]) for r in spaced_seeds.leaks(docs, benchmark).collect()} == {(0, 1), (1, 2), (2, 2)}
    assert {r["doc_id"] for r in spaced_seeds.drop_leaks(docs, benchmark).collect()} == {1, 2}


def test_ordinary_names_are_no_secrets(spark):
    rng = random.Random(21)
    docs = table(spark, [prose(rng) for _ in range(300)])
    model = secret_scan.fit_randomness(secret_scan.labelled_runs(docs))
    names = """getElementsByTagNameNS XMLHttpRequestEventTarget ArrayIndexOutOfBounds MAX_CONNECTION_RETRY_COUNT
        https://www.example.org/wiki/light-over-small-winter-roads /usr/local/lib/python3/site-packages/requests
        smallwinterroadsunderlight AbstractUserSessionFactoryListener under-the-green-light""".split()
    assert [name for name in names if secret_scan.find_spans(name, model)] == []
    letters = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    keys = ["".join(rng.choices(letters, k=24)) for _ in range(200)]  # made up
    assert sum(secret_scan.find_spans(key, model) != [] for key in keys) >= 195
    assert secret_scan.find_spans("4929 12345678901234567890", model) == []


def filled(node, budget, depth=0):
    """Budgets of the leaves below ``node``, a dict of name to (weight, child or supply), by repeated sharing."""
    def supply(child):
        return child if not isinstance(child, dict) else sum(supply(c) for _, c in child.values())

    shares, wanting, left = {}, dict(node), min(budget, sum(supply(c) for _, c in node.values()))
    while wanting:
        level = left / sum(weight for weight, _ in wanting.values())
        dry = {name: supply(child) for name, (weight, child) in wanting.items() if supply(child) <= level * weight + 1e-9}
        shares |= dry or {name: level * weight for name, (weight, _) in wanting.items()}
        left -= sum(dry.values())
        wanting = {name: c for name, c in wanting.items() if name not in shares}
    return {path: amount for name, share in shares.items() for path, amount in (
        [((name, *below), x) for below, x in filled(node[name][1], share).items()]
        if isinstance(node[name][1], dict) else [((name,), share)])}


def test_shortages_go_to_siblings_first(spark):
    rng = random.Random(22)
    for _ in range(3):
        tree = {d: (rng.randint(1, 5), {lang: (rng.randint(1, 5), {f"{d}{lang}{s}": (rng.randint(1, 5), rng.choice([5, 50, 900]))
                for s in range(3)}) for lang in ("de", "en")}) for d in ("a", "b", "c")}
        leaves, weights = [], []
        for d, (w, langs) in tree.items():
            weights.append((d, None, None, float(w)))
            for lang, (w, sources) in langs.items():
                weights.append((d, lang, None, float(w)))
                weights += [(d, lang, s, float(w)) for s, (w, _) in sources.items()]
                leaves += [(d, lang, s, supply) for s, (_, supply) in sources.items()]
        budgets = mixing.leaf_budgets(
            spark.createDataFrame(leaves, "domain string, lang string, source string, supply long"),
            spark.createDataFrame(weights, "domain string, lang string, source string, weight double"), 2000).collect()
        want = filled(tree, 2000)
        assert len(budgets) == len(want) == 18
        assert all(abs(r["budget"] - want[r["domain"], r["lang"], r["source"]]) < 1e-6 for r in budgets)
