"""Packing documents into fixed-length training sequences of balanced attention cost.

The cost of a sequence is estimated as linear in its tokens plus quadratic in each piece,
because attention stays within a document's piece.  Pieces go, largest first, to the
cheapest sequence that still has room; what fits nowhere is cut to fill the gaps, so that
only the last sequence of a load is padded.  A load is a run of documents that one task
holds at a time, which bounds memory and needs no shuffle.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare
from flowtally.llm.tokens import default_tokenizer, worker_encoder

LOAD_TOKENS = 2_000_000  # ids (of four bytes) that a task holds before it packs them


class _Rooms:
    """Open sequences by the room they have left, with the cheapest one of any range of rooms at hand.

    ``_cheapest`` is a binary tree over rooms: a leaf holds the cheapest sequence with exactly this
    room, every other node the cheaper one of its two branches.
    """

    _NONE = (math.inf,)

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._cheapest: list[tuple] = [self._NONE] * (2 * self._leaves)
        self._by_room: dict[int, list[tuple[float, int, int]]] = {}

    def _renew(self, room: int) -> None:
        held, node = self._by_room[room], self._leaves + room
        self._cheapest[node] = held[0] if held else self._NONE
        while node > 1:
            node //= 2
            self._cheapest[node] = min(self._cheapest[2 * node], self._cheapest[2 * node + 1])

    def add(self, cost: float, sequence: int, room: int) -> None:
        heapq.heappush(self._by_room.setdefault(room, []), (cost, sequence, room))
        self._renew(room)

    def take(self, least: int) -> tuple[float, int, int]:
        """Removes and returns (cost, sequence, room): the cheapest sequence with at least this room, or else the
        cheapest of those with the most room."""
        found, low, high = self._NONE, self._leaves + least, 2 * self._leaves
        while low < high:
            if low % 2:
                found, low = min(found, self._cheapest[low]), low + 1
            if high % 2:
                high -= 1
                found = min(found, self._cheapest[high])
            low, high = low // 2, high // 2
        if found is self._NONE:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._cheapest[2 * node + 1] is not self._NONE)
            found = self._cheapest[node]
        heapq.heappop(self._by_room[found[2]])
        self._renew(found[2])
        return found


def pack(lengths: list[int], size: int = 2048, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for documents of these many tokens.

    Every token lies in exactly one piece, no sequence holds more than ``size`` tokens, and
    there are no more sequences than the tokens need.
    """
    total = sum(lengths)
    count = -(-total // size)
    room = [size] * count
    if count:
        room[-1] = total - size * (count - 1)  # the one sequence that is padded
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    rest: list[tuple[int, int, int]] = []
    for document, length in enumerate(lengths):  # whole sequences first
        start = 0
        while length - start >= size and sequence < count - 1:
            pieces.append((document, start, size, sequence, 0))
            room[sequence] = 0
            start, sequence = start + size, sequence + 1
        if length > start:
            rest.append((length - start, document, start))
    rooms = _Rooms(size)
    for s in range(sequence, count):
        rooms.add(0.0, s, room[s])
    waiting = [(-n, document, start) for n, document, start in rest]  # the longest comes first
    heapq.heapify(waiting)
    while waiting:
        n, document, start = heapq.heappop(waiting)
        cost, into, left = rooms.take(-n)
        part = min(-n, left)  # cut only if it fits nowhere
        pieces.append((document, start, part, into, room[into] - left))
        if left > part:
            rooms.add(cost + part + quadratic * part * part, into, left - part)
        if -n > part:
            heapq.heappush(waiting, (n + part, document, start + part))
    return pieces


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = True, load_tokens: int = LOAD_TOKENS) -> DataFrame:
    """One row per piece: id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them with
    ``end_id``; pieces of a sequence follow each other from offset 0.  NULL and empty texts
    consist of the end id alone; repeated rows are packed like others.
    """
    prepare(docs.sparkSession)
    with open(tokenizer, "rb") as f:
        model = f.read()
    rows = docs.select(F.spark_partition_id().alias("task"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = end_id.to_bytes(4, "little")
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model)
        ids: list = []
        coded: list[bytes] = []
        held, task, first = 0, 0, 0

        def load() -> pa.RecordBatch:
            nonlocal first
            lengths = [len(c) // 4 for c in coded]
            pieces = pack(lengths, size)
            cut = [memoryview(coded[d])[4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
            base = (task << 32) + first
            first += -(-sum(lengths) // size)
            columns = [pa.array([ids[p[0]] for p in pieces], id_type)]
            columns += [pa.array(values, pa.int64()) for values in (
                [p[1] for p in pieces], [p[2] for p in pieces], [zlib.crc32(c) for c in cut],
                [lengths[p[0]] for p in pieces], [base + p[3] for p in pieces], [p[4] for p in pieces])]
            if with_ids:
                columns.append(pa.array([bytes(c) for c in cut], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = None
        for batch in batches:
            id_type = batch.column(1).type
            if batch.num_rows:
                task = batch.column(0)[0].as_py()
            for doc_id, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids.append(doc_id)
                coded.append(encoder.encode([text or ""])[0] + end)
                held += len(coded[-1]) // 4
                if held >= load_tokens:
                    yield load()
                    ids, coded, held = [], [], 0
        if coded:
            yield load()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                "sequence_id long, offset long" + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the pieces, with checksums for their ids."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    return packed_sequences(docs, default_tokenizer(), end_id=1, with_ids=False)
