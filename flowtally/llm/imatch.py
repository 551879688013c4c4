"""Document fingerprints by I-Match: hashes of a document's telling terms.

Terms whose inverse document frequency lies in a chosen band are kept.  The lexicon is
thinned at random many times over, and for each of these lexicons the document's distinct
terms in it are sorted and hashed together: an edit changes only the hashes of lexicons
that hold one of the edited terms.  Lexicons come in sizes that halve from level to level,
and a document uses the two levels that leave it about one term, whatever its length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.ordered import in_parts
from flowtally.llm.storage import prepare

LEXICONS = 32  # random lexicons of each size
COUNTERS = 1 << 18  # document frequencies are kept by term hash in this many counters
IDF_BAND = (3.0, math.inf)  # terms in more than one document in 20 tell little

_NONE = "------"  # no term in this lexicon


def terms(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct lower-case words."""
    from xxhash import xxh64_intdigest

    words = set(text.lower().encode("utf-8", "surrogatepass").split())
    return np.sort(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))


def outside_band(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Marks the counters of terms to leave out, from the document frequencies in all texts.

    Different terms may share a counter, which then shows the sum of their frequencies: on
    average that adds (distinct terms a document / COUNTERS) to a term's share of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs_seen = np.zeros(COUNTERS + 1, np.int64), 0
        for batch in batches:
            found = [terms(t or "") & np.uint64(COUNTERS - 1) for t in batch.column(0).to_pylist()]
            docs_seen += len(found)
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=COUNTERS + 1)
        counts[COUNTERS] = docs_seen
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    counted = (docs.select(text_col).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
               .toPandas())  # COUNTERS + 1 rows at most
    n = np.zeros(COUNTERS + 1)
    n[counted["slot"].to_numpy(int)] = counted["n"]
    with np.errstate(divide="ignore"):
        idf = np.log(max(n[COUNTERS], 1) / n[:COUNTERS])
    return (n[:COUNTERS] > 0) & ((idf < band[0]) | (idf > band[1]))


def fingerprint(found: np.ndarray, outside: np.ndarray) -> str:
    """The level (two hex digits), then six hex digits for each lexicon of that level and of the next.

    A text with no term in the band uses all its terms.
    """
    from xxhash import xxh64_intdigest

    kept = found[~outside[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]]
    kept = kept if len(kept) else found
    level = max(0, round(math.log2(max(len(kept), 1) / 1.4)))
    marks = []
    for size in (level, level + 1):
        bound = np.uint64((1 << 64 - size) - 1)  # this share of the terms is in a lexicon
        for lexicon in range(LEXICONS):
            mixed = (kept ^ np.uint64(0x9E3779B97F4A7C15 * (lexicon + 1) & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
            inside = kept[(mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53) <= bound]
            marks.append(f"{xxh64_intdigest(inside.tobytes()) & 0xFFFFFF:06x}" if len(inside) else _NONE)
    return f"{level:02x}" + "".join(marks)


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among lexicons of a size that both fingerprints use; 1 for equal ones, 0 without such a size."""
    if a == b:
        return 1.0
    width = 6 * LEXICONS
    sizes = [{int(x[:2], 16) + i: x[2 + i * width:2 + (i + 1) * width] for i in range(2)} for x in (a, b)]
    best = 0.0
    for size in sizes[0].keys() & sizes[1].keys():
        pairs = [(sizes[0][size][i:i + 6], sizes[1][size][i:i + 6]) for i in range(0, width, 6)]
        told = [x == y for x, y in pairs if (x, y) != (_NONE, _NONE)]
        best = max(best, sum(told) / len(told) if told else 0.0)
    return best


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Each text's fingerprint beside that of an edited copy and of the next document.

    Columns: id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.  The next document is that with the next id; after the last comes the first.
    Rows of one id follow in a fixed order, rows without an id come first, NULL texts count
    as empty, and a single row is its own next document.
    """
    prepare(docs.sparkSession)
    outside = outside_band(docs, text_col, band)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt, _ = in_parts(rows, "id", with_next=True)
    kind = rows.schema["id"].dataType.simpleString()
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        done = False
        for batch in batches:
            found = []
            for doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "borrowed"))):
                if done:
                    break
                mark = fingerprint(terms(text), outside)
                if last is not None:
                    before, own, own_mark = last
                    changed = edited(own, text)
                    changed_mark = own_mark if changed == own else fingerprint(terms(changed), outside)
                    found.append((before, len(own), hashlib.sha256(changed.encode()).hexdigest(), own_mark, changed_mark,
                                  likeness(own_mark, changed_mark), likeness(own_mark, mark)))
                last, done = (doc_id, text, mark), borrowed
            columns = list(zip(*found)) if found else [()] * 7
            types = [batch.column("id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return dealt.select("id", "text", "borrowed").mapInArrow(
        run, f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def imatch_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The I-Match fingerprint of every document, and how near it stays to that of an edited copy."""
    return compare_with_edits(prepare(spark).read.parquet(f"{tables_dir}/documents.parquet"))
