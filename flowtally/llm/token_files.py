"""Token ids in compact binary files: byte planes of fixed-size blocks, with an index.

A block of ids is turned so that all first bytes come together, then all second bytes and
so on; each plane is compressed with zstandard by itself.  Layout of a file::

    planes of block 0, planes of block 1, ...
    planes of the document ids, planes of the document lengths
    index (JSON): ids per block, position and size of every plane
    length of the index (8 bytes, little-endian), the mark "TKPLANE1"

Files follow the order of document ids, and a reader can fetch any block through the
index.  Each task writes one file under a name of its own, and only the files that
finished tasks report are read, so a task that runs twice does no harm.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.ordered import in_parts
from flowtally.llm.storage import filesystem, new_folder, prepare, stored
from flowtally.llm.tokens import default_tokenizer, worker_encoder

MARK = b"TKPLANE1"
BLOCK_IDS = 1 << 18


def to_planes(values: np.ndarray, level: int = 1) -> list[bytes]:
    """The bytes of fixed-width values plane by plane, each compressed."""
    import zstandard

    turned = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    press = zstandard.ZstdCompressor(level=level)
    return [press.compress(plane.tobytes()) for plane in turned]


def from_planes(planes: list[bytes], dtype: str) -> np.ndarray:
    import zstandard

    press = zstandard.ZstdDecompressor()
    turned = np.stack([np.frombuffer(press.decompress(p), np.uint8) for p in planes])
    return np.ascontiguousarray(turned.T).reshape(-1).view(dtype)


class TokenFileWriter:
    """Writes documents one after another; memory holds one block and two numbers a document."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self._out, self._size, self._at = out, 4 * block_ids, 0
        self._held = bytearray()
        self._docs: list[int | None] = []
        self._lengths: list[int] = []
        self._blocks: list[list[tuple[int, int]]] = []

    def _put(self, values: np.ndarray) -> list[tuple[int, int]]:
        places = []
        for plane in to_planes(values):
            self._out.write(plane)
            places.append((self._at, len(plane)))
            self._at += len(plane)
        return places

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append(doc_id)
        self._lengths.append(len(ids) // 4)
        self._held += ids
        while len(self._held) >= self._size:
            self._blocks.append(self._put(np.frombuffer(bytes(self._held[:self._size]), "<u4")))
            del self._held[:self._size]

    def close(self) -> None:
        if self._held:
            self._blocks.append(self._put(np.frombuffer(bytes(self._held), "<u4")))
        index = {
            "block_ids": self._size // 4, "blocks": self._blocks,
            "docs": self._put(np.array([d or 0 for d in self._docs], "<i8")) if self._docs else [],
            "lengths": self._put(np.array(self._lengths, "<i8")) if self._docs else [],
            "without_id": [i for i, d in enumerate(self._docs) if d is None],
        }
        coded = json.dumps(index).encode()
        self._out.write(coded + len(coded).to_bytes(8, "little") + MARK)


def read_documents(source, size: int) -> Iterator[tuple[int | None, int, list[bytes]]]:
    """(document id, number of ids, ids in pieces) of each document in an open token file."""

    def at(place: tuple[int, int]) -> bytes:
        source.seek(place[0])
        return source.read(place[1])

    tail = at((size - 16, 16))
    if tail[8:] != MARK:
        raise ValueError("not a token file, or one that was cut short")
    n = int.from_bytes(tail[:8], "little")
    index = json.loads(at((size - 16 - n, n)))
    if not index["docs"]:
        return
    docs = from_planes([at(p) for p in index["docs"]], "<i8").tolist()
    for i in index["without_id"]:
        docs[i] = None
    blocks = (from_planes([at(p) for p in b], "<u4") for b in index["blocks"])
    block, used = np.zeros(0, "<u4"), 0
    for doc_id, length in zip(docs, from_planes([at(p) for p in index["lengths"]], "<i8").tolist()):
        pieces, missing = [], length
        while missing:
            if used == len(block):
                block, used = next(blocks), 0
            piece = block[used:used + missing]
            pieces.append(piece.tobytes())
            used, missing = used + len(piece), missing - len(piece)
        yield doc_id, length, pieces


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Writes all texts to files below ``folder``, in ascending order of ids, and returns the list of files.

    Columns: part (the file's place in the order), path, size (bytes), n_ids.  NULL texts
    count as empty; rows without an id come first; rows of one id follow in a fixed order.
    """
    with open(tokenizer, "rb") as f:
        model = f.read()
    rows, _ = in_parts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        writer, total = None, 0
        for batch in batches:
            if writer is None and batch.num_rows:
                encoder = worker_encoder(model)
                part = batch.column("part")[0].as_py()
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
                fs, name = filesystem(path)
                fs.create_dir(name.rpartition("/")[0], recursive=True)
                out = fs.open_output_stream(name, compression=None)
                writer = TokenFileWriter(out)
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode([text or ""])[0] + end
                writer.add(doc_id, ids)
                total += len(ids) // 4
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path], "size": [fs.get_file_info(name).size], "n_ids": [total]})

    return stored(rows.select("id", "text", "part").mapInArrow(run, "part int, path string, size long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, read back through their indexes."""
    listed = sorted(files.collect(), key=lambda r: r["part"])  # a row per file
    starts = list(accumulate((r["n_ids"] for r in listed), initial=0))
    spark = files.sparkSession
    if not listed:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    work = spark.createDataFrame([(i, r["path"], r["size"], s) for i, (r, s) in enumerate(zip(listed, starts))],
                                 "task int, path string, size long, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, name = filesystem(row["path"])
                found, start = [], row["start"]
                with fs.open_input_file(name) as source:
                    for doc_id, length, pieces in read_documents(source, row["size"]):
                        crc = 0
                        for piece in pieces:
                            crc = zlib.crc32(piece, crc)
                        found.append((doc_id, start, length, crc))
                        start += length
                        if len(found) == 50_000:
                            yield _table(found)
                            found = []
                yield _table(found)

    def _table(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                          ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (work.repartitionById(len(listed), F.col("task"))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each one starts, its length and checksum."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, new_folder(spark, "tokens"), default_tokenizer(), end_id=2))
