"""Near duplicates against a comparison of all fingerprints with each other."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flowtally.llm import simhash
from flowtally.llm.components import connected


def _groups(values: list[int], max_bits: int) -> dict[int, int]:
    """The smallest value that each one reaches."""
    root = {v: v for v in values}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in root}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b  c\td e f"
    shingles = ["a b c d", "b c d e", "c d e f"]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"One two") == xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("cell_limit", [20_000, 40])
def test_links_connect_what_is_within_four_bits(spark, cell_limit):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40).tolist()
    values = {0}
    for centre in centres:
        for _ in range(12):
            flips = rng.integers(0, 64, rng.integers(0, 7)).tolist()
            values.add(centre ^ sum({1 << f for f in flips}))
    values |= {centres[0] ^ 1 << i ^ 1 << j for i in range(20) for j in range(i)}  # a dense group
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link(spark.createDataFrame([(v,) for v in signed], "fp long"), cell_limit=cell_limit)
    found = {v: v for v in signed} | {r["node"]: r["root"] for r in connected(links).collect()}
    expected = _groups(sorted(values), 4)
    together: dict[int, set[int]] = {}
    for v, s in zip(values, signed):
        together.setdefault(found[s], set()).add(expected[v])
    assert len(together) == len(set(expected.values()))
    assert all(len(s) == 1 for s in together.values())


def test_components_of_a_long_chain_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(5, 4), (7, 7), (100, 101), (100, 101)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows_keep_their_row_and_group(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 8
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, None: None, 7: 1}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 1), (False, 2), (False, 4), (False, 5), (True, None)]
