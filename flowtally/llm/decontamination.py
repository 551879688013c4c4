"""Finding test items, word for word or reworded, inside training documents.

Word trigrams of the test items that are rare, judged by how often their words occur in
all documents, serve as seeds.  Where a document holds a seed, the item and the passage
around it are aligned word by word (Smith-Waterman), and the score is the share of the
item's words that the passage carries.  Rarity comes from single words, so a test item that was copied
many times keeps its seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare, stored

SEED_WORDS = 3
LEAST_SCORE = 0.8
BLOCK_BYTES = 32 << 20  # text of the test items that tasks hold at a time; more items take more passes

_MATCH, _MISMATCH, _GAP = 1.0, -0.5, -0.5
_TIE = 2.0 ** -20  # what a match counts besides, so that of equal alignments the one with more matches wins
_SIGNS = ".,;:!?\"'()[]{}<>*_-"


def words(text: str) -> list[str]:
    """Lower-case words; punctuation only parts them."""
    text = text.lower()
    for sign in _SIGNS:
        text = text.replace(sign, " ")
    return text.split()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two sequences of word numbers: (score, start, end) in the passage.

    A match counts 1, a replaced, missing or added word -0.5.
    """
    score, _, start, end = align_and_count(item, passage)
    return score, start, end


def align_and_count(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int, int]:
    """(score, matches, start, end) of the best alignment; of equal ones, that with most words matched."""
    n = len(passage)
    steps = _GAP * np.arange(n + 1)
    row, origin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, _MATCH + _TIE, _MISMATCH)
        fresh, start = np.zeros(n + 1), np.arange(n + 1)
        above = row + _GAP
        take = above > fresh
        fresh[take], start[take] = above[take], origin[take]
        take = diagonal > fresh[1:]
        fresh[1:][take], start[1:][take] = diagonal[take], origin[:-1][take]
        # Added words: the best cell to the left, less a gap for each step.
        lead = fresh - steps
        top = np.maximum.accumulate(lead)
        left = np.maximum.accumulate(np.where(lead >= top, np.arange(n + 1), 0))
        row, origin = top + steps, start[left]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (float(row[at]), int(origin[at]), at)
    score = math.floor(2 * best[0]) / 2
    return score, round((best[0] - score) / _TIE), *best[1:]


def _numbers(text: str, known: dict[str, int]) -> np.ndarray:
    """The numbers of a text's words; 0 for words that no test item has."""
    found = words(text)
    return np.fromiter(map(known.get, found, repeat(0)), np.int64, len(found))


def _grams(numbers: np.ndarray) -> np.ndarray:
    """A key for each trigram of known words; -1 where a word is unknown."""
    if len(numbers) < SEED_WORDS:
        return np.zeros(0, np.int64)
    a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
    return np.where((a > 0) & (b > 0) & (c > 0), (a << 42) | (b << 21) | c, -1)


def _items_in_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in loads of at most BLOCK_BYTES."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """(id_col, item_col, score, start_word, end_word): each test item that a document carries.

    ``score`` is the share of the item's words that match along the best alignment, 1 for a full copy.  Items of
    fewer than three words have no seed and never match, nor do items of five words whose middle one was
    replaced.  NULL texts count as empty; a
    repeated row is reported again.
    """
    spark = prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    kind, item_kind = (x.schema[0].dataType.simpleString() for x in (rows, asked))
    found = None
    for block in _items_in_blocks(asked):
        part = _leaks_of_block(rows, block, least_score, kind, item_kind)
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score", "start_word", "end_word")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that carry a test item; rows without an id stay."""
    leaking = stored(find_leaks(docs, items, id_col, text_col).select(id_col).distinct(), "leaking")
    return docs.join(leaking, id_col, "left_anti").select(*docs.columns)


def _leaks_of_block(rows: DataFrame, block: list[tuple[int, str]], least_score: float, kind: str, item_kind: str) -> DataFrame:
    vocabulary = sorted({w for _, text in block for w in words(text)})
    known = {w: i for i, w in enumerate(vocabulary, 1)}
    coded = [_numbers(text, known) for _, text in block]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, np.int64)  # at 0 all other words
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts += np.bincount(_numbers(text or "", known), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counted = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(len(known) + 1)
    often[counted["word"].to_numpy(int)] = counted["n"]
    share = np.log(np.maximum(often, 1) / max(often.sum(), 1))
    # Rare: chance alone puts the trigram into fewer than one in a hundred thousand places.
    seeds: dict[int, list[tuple[int, int]]] = {}
    for i, numbers in enumerate(coded):
        grams = _grams(numbers)
        chance = share[numbers[:-2]] + share[numbers[1:-1]] + share[numbers[2:]] if len(grams) else grams
        rare = int((chance < math.log(1e-5)).sum())
        # A replaced word spoils three trigrams, so with this many one outlasts all edits that the score allows.
        enough = SEED_WORDS * int((1 - least_score) * len(numbers) + 1e-9) + 1
        for at in np.argsort(chance, kind="stable")[:max(rare or len(grams), enough)]:
            seeds.setdefault(int(grams[at]), []).append((i, int(at)))
    keys = np.array(sorted(seeds), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                numbers = _numbers(text or "", known)
                grams = _grams(numbers)
                places: dict[int, list[int]] = {}
                for at in _seed_places(grams, keys):
                    for item, offset in seeds[int(grams[at])]:
                        places.setdefault(item, []).append(int(at) - offset)
                for item, starts in places.items():
                    leak = _best(coded[item], numbers, starts, least_score)
                    if leak:
                        found.append((doc_id, block[item][0], *leak))
            columns = list(zip(*found)) if found else [()] * 5
            types = [batch.column(0).type, item_type, pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["id", "item", "score", "start_word", "end_word"])

    item_type = pa.string() if item_kind == "string" else pa.int64() if item_kind == "bigint" else pa.int32()
    return rows.mapInArrow(run, f"id {kind}, item {item_kind}, score double, start_word long, end_word long")


def _seed_places(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a text has one of the sorted seeds."""
    at = np.flatnonzero(grams >= 0)
    if not len(at) or not len(keys):
        return at[:0]
    nearest = np.minimum(np.searchsorted(keys, grams[at]), len(keys) - 1)
    return at[keys[nearest] == grams[at]]


def _best(item: np.ndarray, numbers: np.ndarray, starts: list[int], least_score: float) -> tuple[float, int, int] | None:
    """The best alignment around the places where an item seems to start; places close together share one."""
    slack = len(item) // 2 + 2
    best, reach = None, -1
    for start in sorted(starts):
        if start <= reach:
            continue
        reach = start + slack // 2
        low, high = max(0, start - slack), start + len(item) + slack
        if np.isin(item, numbers[low:high]).sum() / len(item) < least_score:
            continue  # too few of its words are there for any alignment
        _, matches, a, b = align_and_count(item, numbers[low:high])
        share = matches / len(item)
        if share >= least_score and (best is None or share > best[0]):
            best = (share, low + a, low + b)
    return best


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document carries, with the share of its words that match."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
