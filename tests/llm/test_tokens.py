"""Token counts and the alignment of two tokenizers, against the libraries and a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowtally.llm import alignment, token_counts, tokens

# Made-up odd texts: runs of white space, strings of special tokens, accents apart from their letters, rare signs.
PARTS = [" ", " ", "  ", "\n", "\t", "a", "b", "'s", "1", ".", "é", "<|endoftext|>", "x y", "ab.", "ª", "\x1c", " ", "́", "▁",
         "日本", "Σ", "The", "tion", "　", "İ", "\x00", "😀", "<s>", "a" * 300]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def aligner():
    with open(tokens.default_tokenizer(), "rb") as a, open(alignment.default_pieces(), "rb") as b:
        return alignment.Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def plain(aligner):
    """Groups of token ids of a whole text, by walking along both token lists."""
    bpe = Tokenizer.from_file(tokens.default_tokenizer())
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        a, b = (bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled_a, spelled_b = [aligner.bytes_of_a[i] for i in a], [aligner.bytes_of_b[i] for i in b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            return []
        found, i, j = [], 0, 0
        while i < len(a):
            first, size_a, size_b = (i, j), len(spelled_a[i]), len(spelled_b[j])
            while size_a != size_b:
                if size_a < size_b:
                    i += 1
                    size_a += len(spelled_a[i])
                else:
                    j += 1
                    size_b += len(spelled_b[j])
            i, j = i + 1, j + 1
            found.append((a[first[0]:i], b[first[1]:j]))
        return found

    return groups


def spelled(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 60)))
def test_galloping_finds_all_common_values(a, b):
    a, b = sorted(a), sorted(b)
    assert alignment.common_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]


def test_pieces_align_as_whole_texts_do(aligner, plain):
    for text in filter(None, odd_texts(4000)):
        pieces = [aligner.align(piece) for piece in tokens.cut_at_spaces(text)]
        assert ("" if None in pieces else ";".join(p.text for p in pieces)) == spelled(plain(text)), text


def test_known_pieces_take_little_memory(aligner):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorst", k=8)) for _ in range(3000)]
    assert None not in list(map(aligner.align, words))
    tracemalloc.start()
    try:
        kept = list(map(aligner.align, words))
        assert tracemalloc.get_traced_memory()[0] / len(kept) < 120
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("common_pairs", [0, 40, 1_000_000])
def test_link_strengths_count_over_all_texts(spark, odd_docs, plain, common_pairs):
    texts = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd_texts(200), 100)), "doc_id long, text string"))
    aligned = alignment.aligned_texts(texts, tokens.default_tokenizer(), alignment.default_pieces()).cache()
    per_text = []
    for row in texts.collect():
        groups = plain(row["text"])
        per_text.append((row["doc_id"], groups, Counter((x, y) for a, b in groups for x in a for y in b)))
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["groups"]) for r in aligned.collect()) == Counter(
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), spelled(g)) for i, g, _ in per_text)
    unique = aligned.where("doc_id >= 100")
    only = [(i, links) for i, _, links in per_text if i is not None and i >= 100]
    held = Counter(pair for _, links in only for pair in links)
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    assert sorted(map(tuple, alignment.link_strengths(unique, "doc_id", common_pairs).collect())) == [
        (i, sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links.items()))
        for i, links in only]


def test_aligned_documents_keep_every_row(spark, odd_docs, no_docs, plain, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    rows = alignment.aligned_documents(spark, f"{tmp_path}/some").collect()
    digest = lambda text: hashlib.sha256(spelled(plain(text)).encode()).hexdigest() if text else ""
    assert Counter((r["doc_id"], r["groups_sha256"]) for r in rows) == Counter((r["doc_id"], digest(r["text"])) for r in odd_docs.collect())
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.aligned_documents(spark, f"{tmp_path}/none").count() == 0


def test_counts_equal_the_library(spark, odd_docs, no_docs):
    texts = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd_texts(3000), 100)), "doc_id long, text string"))
    words = Tokenizer.from_file(token_counts.default_tokenizer())
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    whole = Tokenizer.from_file(tokens.default_tokenizer())
    for file, count in ((token_counts.default_tokenizer(), lambda t: len(words.encode(t, add_special_tokens=False).ids)),
                        (alignment.default_pieces(), lambda t: len(pieces.encode(t))),
                        (tokens.default_tokenizer(), lambda t: len(whole.encode(t, add_special_tokens=False).ids))):
        found = token_counts.count_tokens(texts, file, limit=5)
        want = [(r["doc_id"], len((r["text"] or "").encode()), count(r["text"] or "")) for r in texts.collect()]
        assert Counter(map(tuple, found.collect())) == Counter((i, size, n, n > 5) for i, size, n in want)
        assert token_counts.count_tokens(no_docs, file).count() == 0


def test_worker_lengths_survive_being_dropped():
    lengths = token_counts.WordLengths(len, most=10)
    assert [lengths[bytes([i % 37]) * (i % 5)] for i in range(1000)] == [i % 5 for i in range(1000)]
    assert len(lengths) <= 10
