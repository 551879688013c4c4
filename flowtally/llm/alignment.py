"""Aligning the tokens that two tokenizers find in the same text.

Both cut a text into tokens, and each token ends at a byte offset.  Where both have an end, the
text can be cut for both at once: that gives the smallest groups of tokens that cover the same
bytes.  The common ends come from galloping through the longer list of ends for each end of the
shorter one.  Neither tokenizer joins a word to the space behind it, so texts are aligned piece
by piece, and a piece that comes again is not aligned again.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.common import least_held
from flowtally.llm.storage import prepare, stored
from flowtally.llm.tokens import Encoder, Pieces, byte_values, cut_at_spaces, default_tokenizer, kept_by_worker

COMMON_PAIRS = 1_000_000  # pairs of tokens whose counts every task holds; those of all others come from a join
KNOWN_PIECES = 400_000  # aligned pieces that a Python worker keeps for the next texts
TEXTS_AT_ONCE = 100  # texts whose alignments a Python worker hands on together


def default_pieces() -> str:
    """The sentencepiece file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Index pairs (i, j) with a[i] == b[j], for two ascending lists without repeats.

    Each value of the shorter list is looked for from where the last search ended: steps that
    double pass over what is smaller, and a binary search ends within the last step.
    """
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, low, size = [], 0, len(b)
    for i, end in enumerate(a):
        if b[low] < end:
            step = 1
            while low + step < size and b[low + step] < end:
                step *= 2
            low = bisect_left(b, end, low + step // 2, min(low + step + 1, size))
        if low < size and b[low] == end:
            found.append((i, low))
            low += 1
        if low == size:
            break
    return found


@cache
def _spelled(bits: int) -> np.ndarray:
    """How each token of an :class:`Aligned` below 2 ** ``bits`` is written, with the sign behind it."""
    return np.array([f"{token >> 2}{',|,;'[token & 3]}" for token in range(1 << bits)], "S")


class Aligned(bytes):
    """The tokens of a piece of text or of joined pieces, group by group, A's before B's, in an unsigned 32-bit integer each.

    That is the id << 2, plus 0 for an A token before another, 1 for the last A token of a group, 2 and 3 likewise for B.
    Workers keep many pieces, so a piece is one small object, and what follows from it is found for whole texts.
    """

    __slots__ = ()

    @property
    def text(self) -> str:
        """The groups as 'a1,a2|b1', joined by ';'."""
        tokens = np.frombuffer(self, np.uint32)
        return _spelled(int(tokens.max()).bit_length())[tokens].tobytes().translate(None, b"\0")[:-1].decode()

    def sizes(self) -> tuple[int, int, int]:
        """How many A tokens, B tokens and groups there are."""
        n = np.bincount(np.frombuffer(self, np.uint32) & 3, minlength=4).tolist()
        return n[0] + n[1], n[2] + n[3], n[3]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs of tokens that share a group, as a << 16 | b, and how often they do."""
        tokens = np.frombuffer(self, np.uint32).astype(np.int64)
        last, in_b = tokens & 3 == 3, tokens & 2 > 0
        tokens = (np.cumsum(last) - last) << 32 | tokens >> 2  # the group, then the id
        a, b = tokens[~in_b], tokens[in_b]
        sizes = np.bincount(b >> 32)
        if sizes[a >> 32].sum() <= 4 * len(tokens):
            return np.unique(_pairs(a, b, sizes)[0], return_counts=True)
        # Tokens that a large group repeats are paired once, and counted as often as they stand there.
        (a, times_a), (b, times_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        pairs, at_a, at_b = _pairs(a, b, np.bincount(b >> 32))
        pairs, which = np.unique(pairs, return_inverse=True)
        return pairs, np.bincount(which, weights=times_a[at_a] * times_b[at_b]).astype(np.int64)


def _pairs(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens in the same group, and where their tokens stand in ``a`` and ``b``; ``sizes``: B tokens by group."""
    group = a >> 32
    partners = sizes[group]
    at_a = np.repeat(np.arange(len(a)), partners)
    at_b = np.arange(len(at_a)) + np.repeat((np.cumsum(sizes) - sizes)[group] - np.cumsum(partners) + partners, partners)
    return (a[at_a] & 0xFFFFFFFF) << 16 | b[at_b] & 0xFFFFFFFF, at_a, at_b


class Aligner:
    """Aligns pieces of text that stand behind a space."""

    def __init__(self, bpe: bytes, pieces: bytes):
        import sentencepiece

        self._encoder = Encoder(bpe, cached_pieces=100_000, special_as_text=True)  # for parts of pieces only
        self._library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_of_a = byte_values(bpe)
        self.bytes_of_b = [
            bytes([int(piece[3:5], 16)]) if self._library.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._library.id_to_piece, range(self._library.get_piece_size())))]
        self._sizes_a, self._sizes_b = list(map(len, self.bytes_of_a)), list(map(len, self.bytes_of_b))

    def align(self, piece: str) -> Aligned | None:
        """The alignment of a space and ``piece``; None if a tokenizer's tokens don't spell them."""
        a = memoryview(self._encoder.after_space(piece)).cast("I").tolist()
        b = self._library.encode(piece) if piece else [self._library.piece_to_id("▁")]  # the library adds the space
        if not b"".join([self.bytes_of_a[i] for i in a]) == b"".join([self.bytes_of_b[i] for i in b]) == b" " + piece.encode():
            return None
        ends = [list(accumulate([sizes[i] for i in ids])) for sizes, ids in ((self._sizes_a, a), (self._sizes_b, b))]
        a, b = [i << 2 for i in a], [i << 2 | 2 for i in b]
        tokens, left, right = [], 0, 0  # where the group begins
        for i, j in common_ends(*ends):
            a[i] += 1
            b[j] += 1
            tokens += a[left:i + 1]
            tokens += b[right:j + 1]
            left, right = i + 1, j + 1
        return Aligned(array("I", tokens).tobytes())


def aligned_texts(docs: DataFrame, bpe: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_a, n_b, n_groups, groups, pairs, times) of a space and each text.

    A is the byte-level BPE file ``bpe``, B the sentencepiece file ``pieces``; strings of special
    tokens are ordinary text.  ``groups`` spells the groups of token ids as 'a1,a2|b1;a3|b2,b3'.
    ``pairs`` lists the different pairs of tokens that share a group, as a << 16 | b, and
    ``times`` how often they do.  Texts that are NULL or empty, and those that one tokenizer
    can't spell, have no tokens.
    """
    prepare(docs.sparkSession)
    models = []
    for path in (bpe, pieces):
        with open(path, "rb") as f:
            models.append(f.read())
    name = f"aligner-{hash(tuple(models))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_by_worker(name, lambda: Pieces(Aligner(*models).align, KNOWN_PIECES))
        # The alignment is some ten times as large as the texts, so that of a few is handed on at a time.
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for text in batch.column(1).to_pylist():
                found = list(map(known.__getitem__, cut_at_spaces(text))) if text else []
                if not found or None in found:
                    rows.append((0, 0, 0, "", [], []))
                    continue
                whole = Aligned(b"".join(found))
                rows.append((*whole.sizes(), whole.text, *whole.links()))
            columns = zip(*rows)
            types = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))],
                                             [id_col, "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, n): in how many texts each pair of tokens is linked."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))


def link_strengths(aligned: DataFrame, row_col: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """(row_col, n_links, n_best, count_sum) of each aligned text, by the counts of its links in all texts.

    ``n_best`` links have the highest count of all pairs with their A token, ties included;
    ``count_sum`` adds up the counts of all links.  ``row_col`` tells rows apart.
    """
    spark = aligned.sparkSession
    counts = stored(linked_pairs(aligned), "token-pairs")
    token_a = F.shiftright("pair", 16)
    best = counts.groupBy(token_a.alias("a")).agg(F.max("n").alias("best"))  # a row per id of the vocabulary at most
    least = least_held(counts, "n", common_pairs)
    held = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    tops = best.toArrow()
    best_of = np.zeros(1 + max(tops["a"].to_pylist(), default=0), np.int64)
    best_of[tops["a"].to_numpy()] = tops["best"].to_numpy()
    shared = spark.sparkContext.broadcast((held["pair"].to_numpy(), held["n"].to_numpy(), best_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted, best_of = shared.value
        known, counted = np.append(known, -1), np.append(counted, 0)
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (1, 2))
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(known[:-1], pairs)
            at[known[at] != pairs] = -1
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = lambda values: pa.array(np.bincount(owner, weights=values, minlength=len(sizes)).astype(np.int64))
            n = counted[at]
            rest = np.flatnonzero(at < 0)
            ends = pa.array(np.concatenate(([0], np.searchsorted(rest, np.cumsum(sizes)))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sums(times), sums(times * ((n > 0) & (n == best_of[pairs >> 16]))), sums(times * n),
                 *(pa.ListArray.from_arrays(ends, pa.array(x[rest])) for x in (pairs, times))],
                [row_col, "n_links", "n_best", "count_sum", "pairs", "times"])

    kind = aligned.schema[row_col].dataType.simpleString()
    found = stored(aligned.select(row_col, "pairs", "times").mapInArrow(
        run, f"`{row_col}` {kind}, n_links long, n_best long, count_sum long, pairs array<long>, times array<long>"), "link-strengths")
    # Links that the held table lacks.
    rest = (found.select(row_col, F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(row_col, "x.pairs", "x.times")
            .join(counts.where(F.col("n") < least).withColumnRenamed("pair", "pairs"), "pairs")
            .join(F.broadcast(best), F.shiftright("pairs", 16) == F.col("a"))
            .groupBy(row_col).agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                  F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return found.join(rest, row_col, "left").select(
        row_col, "n_links", (F.col("n_best") + more("more_best")).alias("n_best"), (F.col("count_sum") + more("more_sum")).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document's byte-level BPE tokens with its sentencepiece tokens: sizes, a digest of the
    groups, and how well its links agree with those of all documents."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    aligned = aligned_texts(docs, default_tokenizer(), default_pieces())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()),
                  "aligned-texts")
    return (kept.drop("pairs", "times").join(link_strengths(kept, "row"), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
