"""Toxicity, I-Match, decontamination, personal data and language model on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.llm import decontamination, imatch, language_model, pii, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; toxic ones hold one of two invented insults, some in disguise."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=40)
        if i % 4 == 0:
            text.insert(rng.randrange(40), rng.choice(["zonker", "Zonkers", "z0nker", "grimblat"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_is_learned_and_held_out_documents_are_told_apart(labelled):
    kept_out = toxicity.held_out("doc_id", 5)
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.where(~kept_out).select("doc_id", "toxic"))
    rows = toxicity.scores(labelled, model).join(labelled.where(kept_out), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in rows) >= 0.97 * len(rows)


def test_toxicity_folds_disguises_and_skips_exceptions():
    assert toxicity.fold("Ѕtup1d") == toxicity.fold("stupid") == toxicity.fold("ｓｔｕｐ１ｄ")
    assert toxicity.fold("ｆｏｏｌ") == toxicity.fold("fool")
    matcher = toxicity._Matcher(toxicity.ToxicityModel({"trash": 5.0}, exceptions=("trash can",)))
    assert matcher.features("a trash can")[0] == 0
    assert matcher.features("tr4sh talk")[0] == pytest.approx(math.log1p(5))


def test_weaker_and_short_toxic_words_count_and_copied_texts_do_not(spark):
    """Made-up documents with invented insults: a frequent one, a rarer one that clean texts have too, and a short one."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    copied = [f"copied{c}" for c in "abcdefghijklmnopqrst" * 6]
    rows = []
    for i in range(3000):
        text = rng.choices(plain, k=40)
        if i % 2:
            text.insert(rng.randrange(40), "zonker" if i % 10 < 6 else "grimbat" if i % 10 == 7 else "vuq")
        elif i % 500 == 0:
            text.append("grimbat")
        rows.append((i, " ".join(text), i % 2))
    rows += [(3000 + i, " ".join([*copied, f"end{i}"]), 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(model.weights) == {"zonker", "grimbat", "vuq "}
    assert model.weights["grimbat"] < 0.6 * model.weights["zonker"]
    asked = spark.createDataFrame([(i, " ".join([*rng.choices(plain, k=40), w])) for i, w in enumerate(["zonker", "grimbat", "vuq", "vuqa"])],
                                  "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in toxicity.scores(asked, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_whole_words_and_excusing_phrases_are_learned(spark):
    """Made-up documents: the invented insult "moonk" begins a common clean word, and "zonker" is harmless before "lamp"."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    extra = lambda i: ["moonk", "zonker"][i // 2 % 2] if i % 2 else "moonkeys" if i % 4 else "zonker lamp" if i % 100 == 0 else ""
    rows = [(i, " ".join([*rng.choices(plain, k=20), extra(i), *rng.choices(plain, k=20)]), i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert set(model.weights) == {toxicity.fold("moonk")[1:], toxicity.fold("zonker")[1:-1]}
    assert model.exceptions == (toxicity.fold("zonker lamp").strip(),)
    asked = spark.createDataFrame(list(enumerate(["a moonk", "the moonkeys", "some zonkers", "a zonker lamp"])), "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in toxicity.scores(asked, model).orderBy("doc_id").collect()] == [True, False, True, False]


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    model = toxicity.train(odd_docs, labels)
    assert all(r["score"] < 0.5 for r in toxicity.scores(odd_docs, model).collect())
    assert toxicity.without_toxic(odd_docs, model).count() == 8
    assert toxicity.scores(no_docs, model).count() == 0


def test_imatch_follows_edits_and_next_documents(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts[7] = texts[8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in imatch.compare_with_edits(docs).collect()}
    for i, text in enumerate(texts):
        following, n = texts[(i + 1) % 60], len(text) // 4
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest()
    assert rows[7]["fingerprint"] == rows[8]["fingerprint"] and rows[7]["near_next"] == 1
    others = [rows[i] for i in range(60) if i != 7 and len(texts[i]) > 300]
    assert np.mean([r["near_edited"] for r in others]) > 0.3 > 0.05 > np.mean([r["near_next"] for r in others])


def test_imatch_of_odd_rows(odd_docs, no_docs):
    rows = imatch.compare_with_edits(odd_docs).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter([1, 2, 3, 4, 5, 5, None, 7])
    assert imatch.compare_with_edits(no_docs).count() == 0


def _alignment(item: list[int], passage: list[int]) -> float:
    """Smith-Waterman cell by cell."""
    table = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -0.5), table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
    return max(map(max, table))


def test_alignment_scores_like_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 20))
        score, start, end = decontamination.align(item, passage)
        assert score == _alignment(item.tolist(), passage.tolist())
        assert _alignment(item.tolist(), passage[start:end].tolist()) == score


def test_copied_and_edited_items_are_found(spark, odd_docs, no_docs):
    item = "the committee postponed its vote on coastal wind farms until both counties publish their noise measurements next spring"
    edited = item.replace("coastal", "offshore").replace("both ", "")
    texts = [f"some words before. {item.upper()}! and after", f"intro {edited} outro", "a committee measured the wind next spring", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "two words")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(rows) == {0, 1} and rows[0]["score"] == 1 and 0.8 <= rows[1]["score"] < 1
    assert (rows[0]["start_word"], rows[0]["end_word"]) == (3, 3 + len(item.split()))
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()} == {2, 3}
    assert decontamination.find_leaks(odd_docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(no_docs, items).count() == 0


def test_edited_items_are_found_as_by_aligning_every_pair(spark):
    """Made-up items whose words are common, each copied with up to a third of its words replaced."""
    rng = random.Random(5)
    common, other = [f"c{i}" for i in range(60)], [f"o{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(common, k=6 + i))) for i in range(30)]
    docs = []
    for item, text in items:
        for share in (0.0, 0.1, 0.2, 0.34):
            copy = text.split()
            for at in rng.sample(range(len(copy)), int(share * len(copy))):
                copy[at] = rng.choice(other)
            docs.append((len(docs), " ".join(rng.choices(common, k=40) + copy + rng.choices(other, k=40))))
    want = set()
    known = {w: i for i, w in enumerate(common, 1)}
    for doc, text in docs:
        for item, asked in items:
            coded = decontamination._numbers(asked, known)
            _, matches, _, _ = decontamination.align_and_count(coded, decontamination._numbers(text, known))
            if matches / len(coded) >= decontamination.LEAST_SCORE:
                want.add((doc, item))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) >= 80
    assert want <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_an_item_is_found_without_its_only_rare_word(spark):
    rng = random.Random(6)
    usual = ["the", "of", "and", "to", "in", "is"]  # made-up text of six very common words
    text = rng.choices(usual, k=24)
    text[12] = "zebra"
    docs = [(0, " ".join(text)), (1, " ".join(text).replace("zebra", "horse")), *((i, " ".join(rng.choices(usual, k=3000))) for i in range(2, 9))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(7, " ".join(text))], "item_id long, text string"))
    assert {r["doc_id"]: r["score"] for r in found.where("doc_id < 2").collect()} == {0: 1.0, 1: 23 / 24}


def test_items_with_a_seventh_of_their_words_replaced_are_found(spark):
    item = [f"w{i}" for i in range(35)]
    texts = [" ".join(["before", *(f"new{i}" if i in replaced else w for i, w in enumerate(item)), "after"])
             for replaced in ({5, 11, 17, 23, 29}, {1, 5, 9, 15, 20, 25, 30}, {1, 5, 9, 13, 17, 21, 25, 29})]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r["doc_id"]: r["score"] for r in decontamination.find_leaks(docs, items).collect()} == {0: 30 / 35, 1: 28 / 35}


_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _base_spans(text: str) -> str:
    spans = []
    for order, (kind, pattern) in enumerate(_PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 12 <= len(digits) <= 19 and _passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(spans))


def test_base_spans_equal_plain_regular_expressions(spark):
    """Random strings of invented personal data and odd pieces."""
    rng = random.Random(3)
    pieces = ["a", "b.", "@", "x.y", "-", "_", "1", "22", "255.", "300.", "4.", "+1", " ", "(736)", "555-1234", "4111 1111 1111 1111", "é", "😀", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a" * 50_000 + "@", "1." * 50_000, "a@" + "b." * 50_000 + "c", "+1" + " " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["base_sha256"] for r in pii.personal_data(docs).collect()}
    assert all(found[i] == hashlib.sha256(_base_spans(t).encode()).hexdigest() for i, t in enumerate(texts))


def test_labelers_add_what_base_patterns_run_together(spark, odd_docs, no_docs):
    """A made-up phone number right before a made-up card number: together too long for either."""
    texts = ["call +1 (736) 555-1234 4111111111111111 now"] * 3 + ["mail a@b.cc"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs).collect()}
    assert spans[0] == "phone:5:22,card:23:39" and spans[3] == "email:5:11"
    assert pii.redacted(docs).where("doc_id = 0").first()["text"] == "call [PHONE] [CARD] now"
    assert {r["n_email"] for r in pii.personal_data(odd_docs).collect()} == {0}
    assert Counter(pii.redacted(odd_docs).collect()) == Counter(odd_docs.collect())
    assert pii.personal_data(no_docs).count() == 0


def test_reliabilities_trust_labelers_that_agree():
    chance = pii.reliabilities({(1, 1, 0): 500, (-1, -1, 0): 500, (1, 1, -1): 20, (-1, -1, 1): 20})
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1


@pytest.mark.parametrize("common", [500_000, 5])
def test_word_model_and_counts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "bb", "The", "the", "élan", "long-word-here", "x\ty"], k=rng.randint(0, 30))) for _ in range(80)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    counts = Counter(w for i, doc in enumerate(tokens) if i % 4 for w in doc)
    total, spread = sum(counts.values()), math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for i, doc in enumerate(tokens):
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(doc), sum(w in counts for w in doc), total)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.1) - spread for w in doc))
        assert rows[i]["score"] < 0


@pytest.mark.parametrize("least", [1, 3])
def test_next_byte_chances_add_up_to_one(least):
    """With and without the rarer bytes left out of the trie."""
    counts, totals = {}, {}
    for size in range(1, 9):
        grams = Counter(s[i - size:i] for s in (b" banana ", b" bandana ", b" cabana ") for i in range(size, len(s) + 1))
        kept = {g: n for g, n in grams.items() if n >= least}
        counts[size] = (np.array([int.from_bytes(g, "big") for g in kept], np.uint64), np.array(list(kept.values()), int))
        followed = Counter()
        for gram, n in grams.items():
            followed[int.from_bytes(gram[:-1], "big")] += n
        totals[size] = (np.array(sorted(followed), np.uint64), np.array([followed[c] for c in sorted(followed)]))
    trie = language_model.Trie.learn(counts, totals)
    for context in (b"", b"a", b"an", b" ban", b"zz", b"xyzan"):
        keys = np.array([int.from_bytes(context, "big") << 8 | b for b in range(256)], np.uint64)
        assert (10 ** trie.cost(keys, np.full(256, len(context) + 1))).sum() == pytest.approx(1)


@pytest.mark.parametrize("common", [500_000, 50])
def test_scores_use_every_context(spark, monkeypatch, common):
    """Made-up words with over 400,000 different contexts, most of them seen once."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=13)) for _ in range(500)) for _ in range(100)]
    texts += [" ".join(w[:9] + "xyz" for w in texts[0].split()), "a bc " + texts[1][:50] + " é"]  # not learned from
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 100).collect()}

    def grams(text: str) -> list[bytes]:
        """Each byte that is charged for, with the bytes that it is predicted from."""
        asked, before = [], b"\n\n\n\n\n "
        for word in text.encode().split() + [b"\n"]:
            line = before + word + b" "
            for i in range(min(len(word) + 1, 3)):  # predicted from five to seven bytes, across words
                asked.append(line[len(before) + i - 5 - i:][:6 + i])
            for i in range(len(before) + 3, len(line)):
                asked.append(line[max(len(before) - 1, i - 7):i + 1])
            before = line
        return asked

    counts = {size: Counter() for size in range(1, 9)}
    for text in texts[:100]:
        for gram in grams(text):
            for size in range(1, len(gram) + 1):
                counts[size][gram[-size:]] += 1
    assert len(counts[8]) > 400_000
    followed = {size: Counter() for size in counts}
    kinds = {size: {} for size in counts}
    for size, seen in counts.items():
        for gram, n in seen.items():
            followed[size][gram[:-1]] += n
            kinds[size].setdefault(gram[:-1], []).append(gram)

    def chance(gram: bytes) -> float:
        size = len(gram)
        if not size:
            return 1 / 256
        context = gram[:-1]
        if gram in counts[size]:
            return (counts[size][gram] - 0.5) / followed[size][context]
        if context not in followed[size]:
            return chance(gram[1:])
        known = kinds[size][context]
        left = 1 - sum(chance(g[1:]) if size > 1 else 1 / 256 for g in known)
        return 0.5 * len(known) / followed[size][context] / max(left, 1e-9) * chance(gram[1:])

    for i in (0, 57, 100, 101):
        assert found[i] == pytest.approx(sum(math.log10(chance(g)) for g in grams(texts[i])))


def test_language_model_of_odd_rows(odd_docs, no_docs):
    assert language_model.score_texts(odd_docs, F.lit(True)).count() == 8
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0
