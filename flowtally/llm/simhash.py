"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into two halves, and each half into two-bit segments.  The bits set
in each segment place a half on a grid, and moving from one half to another takes at
least as many grid steps (Manhattan distance) as there are differing bits at most: two
fingerprints at four bits or fewer are within two steps in one of the halves.  Points two
steps apart share a grid cell one step from each, so every fingerprint enters its own
cell and the neighbouring ones, fingerprints that meet in a cell are compared bit by bit,
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import connected
from flowtally.llm.storage import prepare, stored

MAX_BITS = 4  # two grid steps in one half: what the cells below are made for
CELL_LIMIT = 20_000  # fingerprints that one task compares with each other at a time

_LOW = np.uint64(0x5555555555555555)
_HALF = np.uint64(0xFFFFFFFF)
_UPPER = np.uint64(1 << 32)


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; zero without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 50_000):  # bounds what a very long text takes at once
        upto = min(n, at + 50_000)
        hashes = np.fromiter(
            (xxh64_intdigest(joined[s:e], 42)
             for s, e in zip(starts[at:upto].tolist(), ends[at + k - 1:upto + k - 1].tolist())),
            "<u8", upto - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fp): the fingerprint of every document as a signed 64-bit integer; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _own_cells(fps: np.ndarray) -> np.ndarray:
    """The cell of the lower half of each fingerprint, then those of the upper halves."""
    counts = fps - ((fps >> np.uint64(1)) & _LOW)  # bits set in each two-bit segment
    return np.concatenate((counts & _HALF, (counts >> np.uint64(32)) | _UPPER))


def _with_neighbours(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cell and those one step from it, with the index of the cell they come from."""
    everyone = np.arange(len(cells))
    near, owners = [cells], [everyone]
    for segment in range(16):
        step = np.uint64(1 << (2 * segment))
        value = (cells >> np.uint64(2 * segment)) & np.uint64(3)
        for fits, moved in ((value > 0, cells - step), (value < 2, cells + step)):
            near.append(moved[fits])
            owners.append(everyone[fits])
    return np.concatenate(near), np.concatenate(owners)


def _enter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        cells, owners = _with_neighbours(_own_cells(fps.view(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells.view(np.int64)), pa.array(np.tile(fps, 2)[owners])], ["cell", "fp"])


def _own_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, n = np.unique(_own_cells(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)),
                             return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(n)], ["own", "n"])


def _spread(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among many fingerprints: a search that drops each one it reaches."""
    rest = fps
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            chunk, front = front[:64], front[64:]
            near = np.zeros(len(rest), bool)
            for one in chunk:
                near |= np.bitwise_count(rest ^ one) <= max_bits
            reached, rest = rest[near], rest[~near]
            if len(reached):
                yield np.full(len(reached), root), reached
                front = np.concatenate((front, reached))


def _links(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal cells."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        found.extend(_spread(np.unique(fps[start:start + size]), max_bits))
    keep = np.repeat((sizes > 1) & (sizes <= 32), sizes)
    cells, fps = cells[keep], fps[keep]
    for shift in range(1, min(32, len(fps))):
        near = (cells[shift:] == cells[:-shift]) & (np.bitwise_count(fps[shift:] ^ fps[:-shift]) <= max_bits)
        found.append((fps[:-shift][near], fps[shift:][near]))
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
    pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def link(fps: DataFrame, max_bits: int = MAX_BITS, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """(a, b): links that connect exactly the distinct fingerprints ``fp`` within ``max_bits`` bits.

    Any two within that distance are connected, directly or through others; dense groups
    get no link for every pair.  A cell with more than ``cell_limit`` fingerprints is dealt
    out in blocks that are compared two by two, each pair of blocks in a task of its own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cells, owners = _with_neighbours(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(n[owners])], ["cell", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cells, held = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cell, block, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held_cells = np.concatenate((held_cells, np.stack((cell, block), 1)))
            held = np.concatenate((held, fp.view(np.uint64)))
            last = np.flatnonzero((held_cells != held_cells[-1]).any(1))
            cut = last[-1] + 1 if len(last) else 0  # the last cell may go on in the next batch
            if cut:
                yield _links(_run_ids(held_cells[:cut]), held[:cut], max_bits)
                held_cells, held = held_cells[cut:], held[cut:]
        if len(held):
            yield _links(_run_ids(held_cells), held, max_bits)

    # A cell is entered from itself and at most 32 neighbours: only near a crowded one can it be too full.
    full = (fps.select("fp").mapInArrow(_own_only, "own long, n long").groupBy("own").agg(F.sum("n").alias("n"))
            .where(F.col("n") * 33 > cell_limit).mapInArrow(crowded, "cell long, n long")
            .groupBy("cell").agg((F.sum("n") / cell_limit + 2).cast("long").alias("blocks")))
    full = stored(full, "full-cells")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(other, mine) * F.col("blocks") + F.greatest(other, mine))
    entered = fps.select("fp").mapInArrow(_enter_cells, "cell long, fp long")
    dealt = (entered.join(full, "cell", "left")
             .select("cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                       .otherwise(pairs)).alias("block"), "fp"))
    return (dealt.repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInArrow(compare, "a long, b long").distinct())


def _run_ids(keys: np.ndarray) -> np.ndarray:
    """Numbers the runs of equal rows."""
    return np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(1))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id): the group of near copies of every document.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest id that
    can be reached over fingerprints that differ in ``max_bits`` bits or fewer.  NULL and
    empty texts have fingerprint zero and link like any other.  Repeated rows and repeated
    ids each keep their row; a NULL id is never a component's id unless it has no other.
    """
    prepare(docs.sparkSession)
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected(link(nodes.select("fp"), max_bits)).select(F.col("node").alias("fp"), "root")
    rooted = nodes.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(first, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Rows that repeat an id count as one document.  Rows without an id can't be told apart
    and stay.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_bits).select(id_col, "component_id"), "groups")
    copies = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), "copies")
    kept = docs.join(copies, id_col, "left_anti")
    repeated = stored(groups.groupBy(id_col).count().where(F.col(id_col).isNotNull() & (F.col("count") > 1)).select(id_col), "repeated-ids")
    if not repeated.isEmpty():
        kept = kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
    return kept.select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its group of near copies."""
    return near_duplicates(prepare(spark).read.parquet(f"{tables_dir}/documents.parquet"))
