"""Scoring texts by prediction by partial matching (PPM), beside a plain word model.

The PPM model is a trie of byte contexts.  A byte that never followed a context escapes to
the next shorter one, where the bytes that the longer context knows are excluded; escapes
are estimated by method D.  The first three bytes of a word are predicted from the end
of the words before it too, all others from the up to seven bytes before them in the word, the
space before it included.  So most of a word costs the same wherever it stands, and is
scored once.

The trie keeps every context, so it grows with the texts.  It is dealt over tasks by the end
of the contexts, where each different word and word start is scored once.  Tasks that score
texts hold the results of the commonest ones; those of all others come from a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare, stored

ORDER = 7  # bytes of context
COMMON_WORDS = 500_000  # words, and as many word starts, whose counts and costs every task holds
SHARED_SIZE = 3  # keys of up to so many bytes are few, and known to every part of the trie
PART_ROWS = 1_000_000  # bytes to score that a part of the trie has on average at most
END = b"\n"  # the end of a text, counted as a word

_TALLIED = 100_000  # counts above are tallied as this one
_BEFORE = b"\n\n\n\n\n "  # what a text's first word follows


def words(text: str) -> list[bytes]:
    """Words of the text with A-Z in lower case, then one end."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    found.append(END)
    return found


class Cut:
    """The words of some texts, all in one buffer, where a space ends each of them."""

    def __init__(self, texts: list[str | None]):
        buffer, sizes = bytearray(), []
        for text in texts:
            found = words(text or "")
            sizes.append(len(found))
            buffer += _BEFORE + b" ".join(found) + b" "
        self.sizes = np.array(sizes, np.int64)
        buffer = bytes(buffer + b"  ")
        stream = np.frombuffer(buffer, np.uint8)
        # What stands before a text counts as one more word here, which is left out again.
        ends = np.flatnonzero(stream[:-2] == 0x20) + 1
        every = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(buffer)])
        is_word = np.ones(len(ends), bool)
        is_word[np.cumsum(self.sizes + 1) - self.sizes - 1] = False
        coded = every.dictionary_encode()
        self.different = pc.binary_slice(coded.dictionary, 0, -1)  # words, and what stands before texts
        self.at = coded.indices.to_numpy()[is_word]  # the place of each word in ``different``
        self._begins = np.append(0, ends)[:-1][is_word]
        self._eight = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))  # the eight bytes from each byte on

    def starts(self) -> np.ndarray:
        """For each word the eight bytes up to its third one, as one number, with spaces for what a short word lacks."""
        keys = self._eight[self._begins - 5].astype(np.uint64)
        short = _one_letter(keys)
        keys[short] = (keys[short] >> np.uint64(8) << np.uint64(8)) | np.uint64(0x20)
        return keys


def _eight_bytes(keys: np.ndarray) -> pa.Array:
    """Numbers of eight bytes, as the bytes themselves."""
    ends = np.arange(0, 8 * len(keys) + 1, 8, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.astype(">u8"))])


def _one_letter(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(8)) & np.uint64(0xFF) == 0x20


def count(texts: DataFrame) -> DataFrame:
    """(start, word, n) over all texts of the first column: counts of words, and where start
    is true of the eight bytes up to a word's third one.  Texts whose second column is false
    add what they have with a count of 0.  NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[pa.Table]] = {False: [], True: []}

        def merge(is_start: bool) -> pa.Table:
            merged = pa.concat_tables(found[is_start]).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
            found[is_start] = [merged]
            return merged

        def flush(is_start: bool) -> Iterator[pa.RecordBatch]:
            if found[is_start]:
                merged = merge(is_start)
                yield from merged.add_column(0, "start", pa.array([is_start] * len(merged))).to_batches(max_chunksize=100_000)
            found[is_start] = []

        for batch in batches:
            if not batch.num_rows:
                continue
            cut = Cut(batch.column(0).to_pylist())
            learned = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(float), cut.sizes)
            there = np.flatnonzero(np.bincount(cut.at))
            n = np.bincount(cut.at, weights=learned)[there].astype(np.int64)
            found[False].append(pa.table({"word": cut.different.take(pa.array(there)), "n": n}))
            keys, at = np.unique(cut.starts(), return_inverse=True)
            found[True].append(pa.table({"word": _eight_bytes(keys), "n": np.bincount(at, weights=learned).astype(np.int64)}))
            for is_start in (False, True):
                if len(found[is_start]) >= 8 and len(merge(is_start)) > 500_000:
                    yield from flush(is_start)
        yield from flush(False)
        yield from flush(True)
        pa.default_memory_pool().release_unused()  # the worker lives on

    return texts.mapInArrow(run, "start boolean, word binary, n long").groupBy("start", "word").agg(F.sum("n").alias("n"))


def _spelled(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, lengths, words): for each byte of each word from the fourth one on, and the space
    after it, the up to eight bytes that end there as one number, how many of them there are,
    and the word's index."""
    joined = np.frombuffer(b" " + b" ".join(found) + b" ", np.uint8)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    owner = np.repeat(np.arange(len(found)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # bytes of the word before this one
    lengths = np.minimum(place + 2, ORDER + 1)  # with the space before the word and the byte itself
    keys = np.zeros(len(owner), np.uint64)
    for back in range(min(ORDER, len(joined) - 1), -1, -1):
        taken = np.zeros(len(owner), np.uint64)
        taken[max(0, back - 1):] = joined[max(0, 1 - back):len(joined) - back][:len(owner) - max(0, back - 1)]
        keys = np.where(back < lengths, (keys << np.uint64(8)) | taken, keys)
    later = place >= 3
    return keys[later], lengths[later], owner[later]


def _bytes(is_start: np.ndarray, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, lengths, owners): each byte that a word or a word start is charged for, with the bytes before it."""
    inner, outer = np.flatnonzero(~is_start), np.flatnonzero(is_start)
    parts = []
    if len(inner):
        keys, lengths, owner = _spelled([found[i] for i in inner])
        parts.append((keys, lengths, inner[owner]))
    starts = np.frombuffer(b"".join(found[i] for i in outer), ">u8").astype(np.uint64)
    for missing in (2, 1, 0):  # the first, second and third byte
        there = np.ones(len(starts), bool) if missing else ~_one_letter(starts)
        parts.append((starts[there] >> np.uint64(8 * missing), np.full(int(there.sum()), ORDER + 1 - missing), outer[there]))
    return tuple(map(np.concatenate, zip(*parts)))


def _counted(keys: np.ndarray, lengths: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) of the last ``size`` bytes, of those that were learned."""
    there = (lengths >= size) & (n > 0)
    unique, at = np.unique(keys[there] & np.uint64((1 << 8 * size) - 1), return_inverse=True)
    return unique, np.bincount(at, weights=n[there], minlength=len(unique)).astype(np.int64)


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the keys that every part of the trie knows."""
    for batch in batches:
        n = batch.column(2).to_numpy(zero_copy_only=False)
        keys, lengths, owner = _bytes(batch.column(0).to_numpy(zero_copy_only=False).astype(bool), batch.column(1).to_pylist())
        for size in range(1, SHARED_SIZE + 1):
            unique, sums = _counted(keys, lengths, n[owner], size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(unique), size, np.int32)), pa.array(unique.view(np.int64)), pa.array(sums)], ["size", "key", "n"])


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each byte to score, with the count and the number of the word or start that it belongs to."""
    for batch in batches:
        keys, lengths, owner = _bytes(batch.column(0).to_numpy(zero_copy_only=False).astype(bool), batch.column(1).to_pylist())
        owner = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lengths.astype(np.int32)), pa.array(keys.view(np.int64)), batch.column(2).take(owner), batch.column(3).take(owner)],
            ["size", "key", "n", "item"])


def _find(sorted_keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(sorted_keys, asked), len(sorted_keys) - 1)
    return at, sorted_keys[at] == asked


class Trie:
    """Costs of words by context, with a level for each number of bytes that a key has.

    A level is a tuple of arrays: keys (a context and its next byte, sorted), log10 of the
    next byte's chance, contexts, and log10 of an escape with the exclusions made up for.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def learn(cls, counts: dict[int, tuple[np.ndarray, np.ndarray]], totals: dict[int, tuple[np.ndarray, np.ndarray]],
              shorter_levels: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = ()) -> Trie:
        """From (keys, counts) and (sorted contexts, counts of all that followed them), both by a key's number of bytes.

        Levels that are known already, those of the shortest keys, are taken as they are.
        """
        trie = cls(list(shorter_levels))
        for size in range(len(trie.levels) + 1, ORDER + 2):
            keys, n = counts.get(size, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            order = np.argsort(keys)
            keys, n = keys[order], n[order].astype(float)
            if not len(keys):
                trie.levels.append((keys, n, keys, n))
                continue
            contexts, starts = np.unique(keys >> np.uint64(8), return_index=True)
            kinds = np.diff(np.append(starts, len(keys)))
            known, seen = totals[size]
            total = seen[np.searchsorted(known, contexts)]
            escape = 1 - np.add.reduceat(n - 0.5, starts) / total
            # The known next bytes are excluded below, so the others share what these would have had there.
            shorter = 10 ** trie.cost(keys & np.uint64((1 << 8 * (size - 1)) - 1), np.full(len(keys), size - 1))
            left = np.maximum(1 - np.add.reduceat(shorter, starts), 1e-9)
            trie.levels.append((keys, np.log10((n - 0.5) / np.repeat(total, kinds)), contexts, np.log10(escape / left)))
        return trie

    def cost(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of the chance of each key's last byte after the bytes before it."""
        cost = np.zeros(len(keys))
        open_ = np.ones(len(keys), bool)
        for size in range(len(self.levels), 0, -1):
            known, logs, contexts, escapes = self.levels[size - 1]
            at = np.flatnonzero(open_ & (lengths >= size))
            if not len(at):
                continue
            asked = keys[at] & np.uint64((1 << 8 * size) - 1)
            place, seen = _find(known, asked)
            cost[at[seen]] += logs[place[seen]]
            open_[at[seen]] = False
            at, asked = at[~seen], asked[~seen]
            place, seen = _find(contexts, asked >> np.uint64(8))
            cost[at[seen]] += escapes[place[seen]]
        cost[open_] -= math.log10(256)
        return cost


def _least_kept(tally: list[tuple[int, int]], most: int) -> int:
    """The count from which on at most ``most`` rows remain, from (count, rows with it); equal ones stay or go together."""
    kept, least = 0, _TALLIED + 1
    for n, rows in sorted(tally, reverse=True):
        if kept + rows > most:
            break
        kept, least = kept + rows, n
    return least


def _learned(counts: dict[int, tuple[np.ndarray, np.ndarray]], shorter_levels: Iterable = ()) -> Trie:
    """The trie of these (keys, counts), which hold every byte that followed any of their contexts."""
    totals = {}
    for size, (keys, n) in counts.items():
        contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
        totals[size] = contexts, np.bincount(at, weights=n, minlength=len(contexts))
    return Trie.learn(counts, totals, shorter_levels)


def _costs(items: DataFrame) -> DataFrame:
    """(item, cost): log10 of the chance of the bytes of each word or start in (start, word, n, item), by the
    trie of all that have a count.  Words without bytes of their own to score have no row.

    Whatever a byte's chance depends on ends in the same bytes, so the bytes to score are dealt out by the end
    of their contexts, and each task builds the part of the trie that it needs from what it gets.
    """
    spark = items.sparkSession
    items = items.select("start", "word", "n", "item")
    short = items.mapInArrow(_count_short, "size int, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n")).toArrow()
    size, key, n = (short[c].to_numpy() for c in ("size", "key", "n"))
    shared = spark.sparkContext.broadcast(_learned(
        {s: (key[size == s].view(np.uint64), n[size == s]) for s in range(1, SHARED_SIZE + 1)}).levels[:SHARED_SIZE])
    bytes_asked = items.agg(F.sum(F.when(F.col("start"), 3).otherwise(F.greatest(F.octet_length("word") - 2, F.lit(0))))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), bytes_asked // PART_ROWS + 1)
    context_end = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED_SIZE) - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rows = pa.Table.from_batches(found)
        size, key, n, item = (rows[c].to_numpy() for c in ("size", "key", "n", "item"))
        key = key.view(np.uint64)
        trie = _learned({s: _counted(key, size, n, s) for s in range(SHARED_SIZE + 1, ORDER + 2)}, shared.value)
        different, at = np.unique(item, return_inverse=True)
        cost = np.bincount(at, weights=trie.cost(key, size), minlength=len(different))
        for first in range(0, len(different), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(different[first:first + 100_000]), pa.array(cost[first:first + 100_000])], ["item", "cost"])

    asked = items.mapInArrow(_ask, "size int, key long, n long, item long")
    return asked.repartition(parts, context_end).mapInArrow(run, "item long, cost double").groupBy("item").agg(F.sum("cost").alias("cost"))


def _common(items: DataFrame) -> Column:
    """True for the COMMON_WORDS commonest words and the as many commonest starts."""
    tallies: dict[bool, list[tuple[int, int]]] = {False: [], True: []}
    for start, n, rows in items.groupBy("start", F.least("n", F.lit(_TALLIED))).count().collect():  # a row per count
        tallies[start].append((n, rows))
    return F.col("n") >= F.when(F.col("start"), _least_kept(tallies[True], COMMON_WORDS)).otherwise(_least_kept(tallies[False], COMMON_WORDS))


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, n_known, train_tokens, base_score, score) for every text.

    Both models learn from the rows where ``learn_from`` is true.  ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens, the words and one end: c is the
    token's count, N that of all and V the number of distinct ones in training.  ``score``
    is the log10 probability that the PPM model gives the text's words.  NULL texts count
    as empty; each repeated row is scored.
    """
    spark = prepare(docs.sparkSession)
    learn = F.coalesce(learn_from, F.lit(False))
    counted = stored(count(docs.select(F.col(text_col), learn.alias("learn"))).withColumn("item", F.monotonically_increasing_id()), "word-counts")
    total, distinct = counted.where(~F.col("start") & (F.col("n") > 0)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = math.log10(total + 0.1 * (distinct + 1))

    items = stored(counted.join(_costs(counted), "item", "left")
                   .select("start", "word", "n", F.coalesce("cost", F.lit(0.0)).alias("cost")), "word-costs")
    is_common = _common(items)
    held = items.where(is_common)
    held_words = held.where(~F.col("start")).select("word", "n", "cost").toArrow()
    held_starts = held.where("start").select("word", "cost").toArrow()
    start_keys = np.frombuffer(b"".join(held_starts["word"].to_pylist()), ">u8").astype(np.uint64)
    order = np.argsort(start_keys)
    shared = spark.sparkContext.broadcast(
        (held_words["word"].combine_chunks(), held_words["n"].to_numpy(), held_words["cost"].to_numpy(),
         start_keys[order], held_starts["cost"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, counts, costs, start_keys, start_costs = shared.value
        # The last place stands for what is not held.
        seen, logs, costs = np.append(counts > 0, False), np.append(np.log10(counts + 0.1), 0.0), np.append(costs, 0.0)
        start_costs = np.append(start_costs, 0.0)
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            cut = Cut(batch.column(2).to_pylist())
            sizes = cut.sizes
            at = pc.index_in(cut.different, value_set=known_words).fill_null(-1).to_numpy()[cut.at]
            # Each different start is looked up once.
            starts, same = np.unique(cut.starts(), return_inverse=True)
            start_at, start_held = _find(start_keys, starts)
            start_at = np.where(start_held, start_at, -1)[same]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = lambda x: np.bincount(owner, weights=x, minlength=len(sizes))

            def rest(other: np.ndarray, values: pa.Array) -> pa.ListArray:
                ends = np.searchsorted(other, np.cumsum(sizes))
                return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)

            other, other_starts = np.flatnonzero(at < 0), np.flatnonzero(start_at < 0)
            task = batch.column(0)[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array((task << 40) + (number << 16) + np.arange(len(sizes))), batch.column(1), pa.array(sizes),
                 pa.array(sums(seen[at]).astype(np.int64)), pa.array(sums(logs[at])), pa.array(sums(costs[at] + start_costs[start_at])),
                 rest(other, cut.different.take(pa.array(cut.at[other]))), rest(other_starts, _eight_bytes(starts[same[other_starts]]))],
                ["row", "id", "n_tokens", "n_known", "base", "score", "rest", "rest_starts"])

    texts = docs.select(F.spark_partition_id().cast("long").alias("task"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(run, f"row long, id {kind}, n_tokens long, n_known long, base double, score double, "
                                        "rest array<binary>, rest_starts array<binary>"), "scored-texts")
    # Words and starts beyond the common ones: a row for each different one in a text.
    rare = rows.select("row", F.lit(False).alias("start"), F.explode("rest").alias("word")).union(
        rows.select("row", F.lit(True), F.explode("rest_starts")))
    is_word = ~F.col("start")
    rest = (rare.groupBy("row", "start", "word").agg(F.count("*").alias("times"))
            .join(items.where(~is_common), ["start", "word"]).groupBy("row")
            .agg(F.sum(F.when(is_word & (F.col("n") > 0), F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.when(is_word, F.col("times") * F.log10(F.col("n") + 0.1)).otherwise(0.0)).alias("more_base"),
                 F.sum(F.col("times") * F.col("cost")).alias("more_score")))
    return rows.drop("rest", "rest_starts").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under both models, learned from nine tenths of the documents."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    kept_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scored = score_texts(docs, ~kept_out)
    return scored.select("doc_id", kept_out.alias("held_out"), *scored.columns[1:])
