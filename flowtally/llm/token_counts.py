"""Counting the tokens of texts without encoding every word again and without a shuffle of words.

Tokens never reach over the space between two words, so a text's count is the sum over its words.  Two tiers answer for a word: a compact table of the commonest words' lengths
that all tasks share, and the lengths that a Python worker has found itself and keeps from one
task to the next.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare
from flowtally.llm.tokens import cut_at_spaces, kept_by_worker

# The shared table holds words of so many texts at most.  It only saves work: whatever it lacks
# is encoded where it occurs, so results do not depend on the choice of texts.
SAMPLE_TEXTS = 5_000
SHARED_WORDS = 50_000


def default_tokenizer() -> str:
    """The tokenizer file with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _at_single_spaces(text: bytes) -> list[bytes]:
    if not text or "▁".encode() in text:  # the library takes this sign for a space
        return [text] if text else []
    return [part.encode() for part in cut_at_spaces(text.decode())]


def _whole(text: bytes) -> list[bytes]:
    return [text]


class TokenCounter:
    """Counts tokens as a tokenizer file's own library finds them: tokenizers for .json, sentencepiece for .model.

    No tokens are added to a text, and none are cut off or filled in; special tokens in it count
    as the library's defaults have it.  ``words`` cuts a text (as UTF-8) into parts whose counts
    add up to its own, and ``count`` counts one part.
    """

    def __init__(self, path: str, content: bytes):
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.words = _at_single_spaces  # the library puts a space before a text, and so before each part
            self.count = lambda word: len(pieces.encode(word.decode())) or 1  # a space alone is one token
            return
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.count = lambda word: len(tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        # Where white space is dropped, words are encoded one by one; bytes.split knows no white space that the library doesn't.
        self.words = _whole if self.count(b" \n ") else bytes.split


class WordLengths(dict):
    """Number of tokens by word (as UTF-8).  Unknown words are encoded once and kept; when there are too many, the
    oldest half goes."""

    def __init__(self, count: Callable[[bytes], int], most: int = 1_000_000):
        super().__init__()
        self._count, self._most = count, most

    def __missing__(self, word: bytes) -> int:
        n = self._count(word)
        if len(word) <= 200:
            if len(self) >= self._most:
                for old in list(self)[:self._most // 2]:
                    del self[old]
            self[word] = n
        return n


def common_words(texts: DataFrame, words: Callable[[bytes], list[bytes]], sample_texts: int = SAMPLE_TEXTS,
                 most: int = SHARED_WORDS) -> list[bytes]:
    """The commonest words of about ``sample_texts`` texts of the first column, counted where the texts lie."""
    rows = texts.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words((text or "").encode()))
        top = [(word, n) for word, n in counts.most_common(most) if len(word) <= 100]
        if top:
            yield pa.RecordBatch.from_pydict({"words": [[w for w, _ in top]], "n": [[n for _, n in top]]})

    some = texts.sample(min(1.0, sample_texts / max(rows, 1)), seed=1).mapInArrow(run, "words array<binary>, n array<long>")
    total: Counter = Counter()
    for row in some.collect():  # at most a row per sampled text
        total.update(dict(zip(map(bytes, row["words"]), row["n"])))
    return [word for word, _ in total.most_common(most)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens, over_limit) of every text.

    ``n_bytes`` is the text's size in UTF-8, ``over_limit`` is true if it has more than ``limit``
    tokens.  NULL texts count as empty; repeated rows and NULL ids are counted like others.
    """
    spark = prepare(docs.sparkSession)
    with open(tokenizer, "rb") as f:
        content = f.read()
    counter = TokenCounter(tokenizer, content)
    known = [(word, n) for word in common_words(docs.select(text_col), counter.words) if (n := counter.count(word)) < 256]
    shared = spark.sparkContext.broadcast(([word for word, _ in known], bytes(n for _, n in known)))
    name = f"{hash(content)}-{hash(shared.value[1])}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start() -> tuple[Callable, Callable]:
            own = TokenCounter(tokenizer, content)
            lengths = WordLengths(own.count)
            lengths.update(zip(*shared.value))
            return own.words, lengths.__getitem__

        words, length_of = kept_by_worker(name, start)
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column(1).to_pylist()]
            tokens = [sum(map(length_of, words(text))) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text) for text in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())], [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a sequence of 2048."""
    return count_tokens(prepare(spark).read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
