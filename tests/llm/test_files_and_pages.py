"""Token files, packing, WARC archives and URL verdicts: exact round trips on small rows."""

from __future__ import annotations

import os
import random
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from flowtally.llm import packing, token_files, tokens, url_reputation, warc
from flowtally.llm.storage import new_folder


@pytest.fixture(scope="module")
def tokenizer():
    library = Tokenizer.from_file(tokens.default_tokenizer())  # with its defaults for special tokens
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(tokenizer):
    rng = random.Random(1)
    pieces = [" ", " ", "\n", "\t", "a", "b", "'s", "1", ".", "é", "<|endoftext|>", "x y", "ab.", "é,", "ª", "  ", "\n <|endoftext|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)]
    with open(tokens.default_tokenizer(), "rb") as f:
        coded = tokens.Encoder(f.read(), cached_pieces=200).encode(texts)
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [tokenizer(t) for t in texts]


def test_token_files_keep_order_and_ids(spark, odd_docs, no_docs, tokenizer):
    files = token_files.write_token_files(odd_docs, new_folder(spark, "t"), tokens.default_tokenizer(), 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 5, 7]
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    start = 0
    for r in rows:
        ids = np.array([*tokenizer(texts[r["doc_id"]]), 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = token_files.write_token_files(no_docs, new_folder(spark, "t"), tokens.default_tokenizer(), 2)
    assert token_files.read_token_files(none).count() == 0


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_planes_round_trip(count):
    values = np.random.default_rng(0).integers(0, 1 << 32, count).astype("<u4")
    assert (token_files.from_planes(token_files.to_planes(values), "<u4") == values).all()


def test_packing_places_every_token_once():
    rng = random.Random(9)
    for _ in range(100):
        lengths = [rng.choice([1, 5, 300, 2047, 2048, 2049, 9000, rng.randint(1, 3000)]) for _ in range(rng.randint(0, 60))]
        pieces = packing.pack(lengths)
        covered = {d: sorted((s, n) for e, s, n, _, _ in pieces if e == d) for d in range(len(lengths))}
        assert all(sum(n for _, n in covered[d]) == lengths[d] for d in covered)
        assert all(a + n == b for c in covered.values() for (a, n), (b, _) in zip(c, c[1:]))
        sequences: dict[int, list] = {}
        for _, _, n, sequence, offset in pieces:
            sequences.setdefault(sequence, []).append((offset, n))
        assert len(sequences) == -(-sum(lengths) // 2048)
        for parts in sequences.values():
            parts.sort()
            assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(n for _, n in parts) <= 2048


def test_prior_weight_follows_the_spread(spark):
    rng = random.Random(8)

    def weight(a: float, b: float, hosts: int = 400) -> float:
        shares = [rng.betavariate(a, b) for _ in range(hosts)]
        members = [(i % 20, 50.0, float(sum(rng.random() < s for _ in range(50)))) for i, s in enumerate(shares)]
        return url_reputation.prior_weight(spark.createDataFrame(members, "domain int, n double, k double"), "domain")

    assert 3 < weight(3, 3) < 12 and 40 < weight(60, 40) and weight(3, 3, 25) == url_reputation.PRIOR_PAGES


def test_no_piece_is_cut_while_a_sequence_has_room(monkeypatch):
    rng, taken = random.Random(2), []
    plain = packing._Rooms.take

    def take(rooms, least):
        open_ = [entry for held in rooms._by_room.values() for entry in held]
        fits = [entry for entry in open_ if entry[2] >= least]
        found = plain(rooms, least)
        taken.append(bool(fits))
        most = max(entry[2] for entry in open_)
        assert found == min(fits or [entry for entry in open_ if entry[2] == most])
        return found

    monkeypatch.setattr(packing._Rooms, "take", take)
    for _ in range(5):
        packing.pack([int(rng.lognormvariate(6, 1)) + 1 for _ in range(600)])
    assert {True, False} == set(taken)


def test_packed_ids_are_those_of_the_texts(odd_docs, no_docs, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    rows = packing.packed_sequences(odd_docs, tokens.default_tokenizer(), 1, load_tokens=5000).collect()
    for r in rows:
        ids = np.array([*tokenizer(texts[r["doc_id"]]), 1], "<u4")
        assert r["doc_tokens"] == len(ids) and bytes(r["ids"]) == ids[r["start"]:r["start"] + r["length"]].tobytes()
    assert packing.packed_sequences(no_docs, tokens.default_tokenizer(), 1).count() == 0


def test_segments_are_put_together_again(spark):
    pages = [(1, "http://a.b/", "x" * 5000), (2, None, "x" * 5000), (3, "http://a.b/ü", None), (4, "u", "é" * 40_000), (5, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, new_folder(spark, "w"), segment_bytes=900)
    records = warc.read_archives(archives)
    assert records.where("kind = 'continuation'").count() > 90
    rows = {r["page_id"]: r for r in warc.archived_pages(warc.reassembled(records)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}
    assert all(rows[i]["payload_bytes"] == len((h or "").encode()) and rows[i]["payload_digest"] == warc.payload_digest((h or "").encode())
               for i, _, h in pages)
    # Repeated rows, one id with two payloads, missing ids, and columns named as the operator's own.
    odd = [(1, "u", "y" * 5000, 1), (1, "u", "y" * 5000, 2), (1, "u", "z" * 5000, 3), (None, "u", "y" * 5000, 4), (None, None, None, 5), (2, "u", "z", 6)]
    table = spark.createDataFrame(odd, "page_id long, url string, html string, same int")
    found = warc.archived_pages(warc.reassembled(warc.read_archives(warc.write_archives(table, new_folder(spark, "w"), segment_bytes=900))))
    assert sorted(map(str, found.select("page_id", "payload_digest").collect())) == sorted(
        f"Row(page_id={i}, payload_digest='{warc.payload_digest((h or '').encode())}')" for i, _, h, _ in odd)
    assert found.where("record_type = 'revisit'").count() == 0
    with pytest.raises(Exception, match="do not add up"):
        warc.reassembled(records.where("number != 3")).collect()
    assert warc.archived_pages(warc.reassembled(warc.read_archives(warc.write_archives(table.limit(0), new_folder(spark, "w"))))).count() == 0


def test_rules_equal_their_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    key = lambda row: tuple(map(str, row))
    expected = sorted(con.execute(url_reputation.PAGE_VERDICTS_RULES_SQL).fetchall(), key=key)
    found = url_reputation.page_verdicts(spark, folder)
    assert sorted((tuple(r) for r in found.drop("verdict").collect()), key=key) == expected


def test_reputation_shrinks_small_hosts_to_their_domain(spark):
    rows = [(f"http://bad.site.net/{i}", 0) for i in range(60)] + [("http://new.site.net/", None), ("http://good.other.net/", 1), ("no address", None)]
    rows += [(f"http://fine{i}.edu/", 1) for i in range(80)] + [(None, None)]
    pages = spark.createDataFrame(rows, "url string, good int")
    verdict = {r["url"]: r["verdict"] for r in url_reputation.judge(pages, rules=(), good_col="good").collect()}
    assert verdict["http://bad.site.net/1"] == "block" and verdict["http://new.site.net/"] == "block"
    assert verdict["http://good.other.net/"] == verdict["no address"] == verdict[None] == "allow"
