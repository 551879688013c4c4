"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that look-alike letters and digits standing for letters count
as the letter they imitate.  The lexicon holds beginnings of words, and short words as a
whole, each weighted by how much more often it occurs in toxic documents.  One Aho-Corasick automaton finds them all;
a hit inside an exception phrase does not count.  The summed weights, and their share of
the text's length, give the score through a logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.simhash import near_duplicates
from flowtally.llm.storage import prepare, stored

# Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 8000

LEAST_EXCUSES = 5  # clean documents in which a phrase must occur to excuse a word of the lexicon

# Letters of other scripts that look like Latin ones, then the Latin letters they look like.
_LOOK_ALIKES = ("абеорсухіјѕԁԛԝһ" "αεικνορτυχ", "aбeopcyxijsdqwh" "aeikvoptux")
# Digits and signs written for letters.  One that may stand for i or l folds both into i.
_STAND_INS = ("013457@$|l", "oieastasii")


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in (*range(0x21), *range(0x22, 0x30), 0x3A, 0x3B, 0x3F, *range(0x5B, 0x61))}
    table[0x24] = "s"
    for signs, letters in (_LOOK_ALIKES, _STAND_INS):
        table |= dict(zip(map(ord, signs), letters))
    for i in range(94):  # full-width forms fold as the plain ones do
        plain = ord(chr(0x21 + i).lower())
        table[0xFF01 + i] = table.get(plain, chr(plain))
    table |= dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))  # unseen signs inside words
    return table


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Lower-case text with imitated letters replaced and white space and punctuation as spaces."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)  # by beginning of a folded word; a space ends a whole word
    curve: tuple[float, float, float] = (-5.0, 0.0, 0.0)  # constant, summed weight, weight by length
    exceptions: tuple[str, ...] = ()  # harmless phrases around words of the lexicon


class _Matcher:
    def __init__(self, model: ToxicityModel):
        import ahocorasick

        self._words = ahocorasick.Automaton()
        for term, weight in model.weights.items():
            self._words.add_word(" " + term, (len(term) + 1, weight))
        for phrase in model.exceptions:
            known = fold(phrase)[:-1]
            self._words.add_word(known, (len(known), None))
        if len(self._words):
            self._words.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """Summed weight of all hits, and that weight by thousand characters, both on a log scale."""
        if not len(self._words):
            return 0.0, 0.0
        hits: dict[int, float] = {}
        excused = []
        for end, (length, weight) in self._words.iter(fold(text)):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        for start, end in excused:
            for at in [h for h in hits if start <= h <= end] if len(hits) < 50 else range(start, end + 1):
                hits.pop(at, None)
        total = sum(hits.values())
        return math.log1p(total), math.log1p(1000 * total / (len(text) + 100))


def _terms(text: str) -> set[str]:
    """Whole words, with the space after them, and beginnings of words from four letters on."""
    found = set()
    for word in set(fold(text).split()):
        found.add(word + " ")
        found.update(word[:n] for n in range(4, min(len(word), 12) + 1))
    return found


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_class: int = SAMPLE_PER_CLASS, exceptions: Iterable[str] = ()) -> ToxicityModel:
    """Learns lexicon, weights and curve from at most ``per_class`` labelled documents of each class.

    The sample takes ids in the order of a hash.  A document labelled both ways counts as
    toxic; labels that are NULL or have no document are left out, and near copies within a
    class count once, lest all their words seem to tell.  Without toxic examples the lexicon
    is empty and every score is near zero.

    Phrases of two words that excuse a word of the lexicon are learned from the clean
    documents of the sample; ``exceptions`` adds others.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
             .groupBy("id").agg(F.max("label").alias("label")))
    order = F.xxhash64("id")
    sample = known.where("label = 1").orderBy(order, "id").limit(per_class).union(
        known.where("label = 0").orderBy(order, "id").limit(per_class))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .join(F.broadcast(sample), "id").select("label", "text").distinct(), "toxicity-sample")
    texts = _without_copies(texts)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel(exceptions=tuple(exceptions))
    if not toxic:
        return model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[int(label == 1)].update(_terms(text))
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 50_000):
            some = terms[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({
                "term": some, "toxic": pa.array([counts[1][t] for t in some], pa.int64()),
                "clean": pa.array([counts[0][t] for t in some], pa.int64())})

    counted = texts.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Of a million beginnings, one this one-sided by chance is not to be expected.
    surprise = -math.log(min(0.5, max(toxic / (toxic + clean), 0.02)))

    def tells(n_toxic, n_clean):
        return (n_toxic * surprise > 14) & (n_toxic * (clean + 1) > 20 * n_clean * toxic)

    def weight(n_toxic: int, n_clean: int) -> float:
        return math.log((n_toxic + 0.5) / (toxic + 1)) - math.log((n_clean + 0.5) / (clean + 1))

    ranked = sorted(((weight(r["toxic"], r["clean"]), r["term"], r["toxic"], r["clean"])
                     for r in counted.where(tells(F.col("toxic"), F.col("clean"))).collect()), key=lambda x: (-round(x[0], 6), x[1][-1] == " ", -len(x[1]), x[1]))
    covered: dict[str, tuple[int, int]] = {}  # by beginning, the documents that chosen longer ones account for
    for _, term, n_toxic, n_clean in ranked:
        # A stronger beginning stands for all that go on from it; a weaker one counts by what is left to it.
        if any(term[:n] in model.weights for n in range(4, len(term))):
            continue
        known_toxic, known_clean = covered.get(term, (0, 0))
        n_toxic, n_clean = n_toxic - known_toxic, max(n_clean - known_clean, 0)
        if tells(n_toxic, n_clean):
            model.weights[term] = weight(n_toxic, n_clean)
            for n in range(4, len(term)):
                a, b = covered.get(term[:n], (0, 0))
                covered[term[:n]] = a + n_toxic, b + n_clean
    model.exceptions += _excuses(texts, model)
    found = _measured(texts, "label", "text", model).select("label", "total", "density").toPandas().to_numpy(float)
    model.curve = _fit_curve(found[:, 1:], found[:, 0] == 1)
    return model


def _excuses(texts: DataFrame, model: ToxicityModel) -> tuple[str, ...]:
    """Pairs of neighbouring words, one of them in the lexicon, that are at home in clean texts rather than toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lambda word: word + " " in model.weights or any(word[:n] in model.weights for n in range(4, len(word) + 1))
        for batch in batches:
            found = []
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                said = fold(text).split()
                hits = [known(word) for word in said]
                found += [(f"{a} {b}", label == 1) for a, b in {(said[i], said[i + 1]) for i in range(len(said) - 1) if hits[i] or hits[i + 1]}]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()), pa.array([t for _, t in found], pa.bool_())], ["phrase", "toxic"])

    counted = texts.select("label", "text").mapInArrow(count, "phrase string, toxic boolean").groupBy("phrase").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    return tuple(sorted(r["phrase"] for r in counted.where((F.col("clean") >= LEAST_EXCUSES) & (F.col("clean") > 4 * F.col("toxic"))).collect()))


def _without_copies(texts: DataFrame) -> DataFrame:
    """(label, text) with one of each group of near copies that have the same label."""
    rows = stored(texts.withColumn("id", F.monotonically_increasing_id()), "toxicity-texts")
    groups = near_duplicates(rows, "id").join(rows.select("id", "label"), "id")
    first = groups.groupBy("component_id", "label").agg(F.min("id").alias("id"))
    return stored(rows.join(first.select("id"), "id", "left_semi").select("label", "text"), "toxicity-examples")


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.diag([1e-3, penalty, penalty])
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
    return tuple(map(float, beta))


def _measured(docs: DataFrame, key: str, text_col: str, model: ToxicityModel) -> DataFrame:
    rows = docs.select(F.col(key), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(model)
        for batch in batches:
            found = [matcher.features(t or "") for t in batch.column(1).to_pylist()]
            total, density = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.float64()), pa.array(density, pa.float64())], [key, "total", "density"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, total double, density double")


def _chance(model: ToxicityModel) -> Column:
    constant, total, density = model.curve
    return 1 / (1 + F.exp(-(F.lit(constant) + total * F.col("total") + density * F.col("density"))))


def scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score): the chance, 0 to 1, that each text is toxic; NULL counts as empty."""
    prepare(docs.sparkSession)
    return _measured(docs, id_col, text_col, model).select(id_col, _chance(model).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    prepare(docs.sparkSession)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(model)
        constant, total, density = model.curve
        for batch in batches:
            line = [constant + total * a + density * b
                    for a, b in (matcher.features(t or "") for t in batch.column(columns.index(text_col)).to_pylist())]
            yield batch.filter(pa.array([1 / (1 + math.exp(-min(max(x, -500), 500))) < threshold for x in line], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str, parts: int) -> Column:
    """True for the share of ids kept from training: those whose CRC-32 is divisible by ``parts``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labels."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out("doc_id", 5)))
    return scores(docs, model).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
