"""Token ids of whole texts by a byte-level BPE tokenizer, quickly.

Byte-level BPE never joins a word to the space after it, so a text can be cut before
single spaces, each piece encoded once and its ids reused wherever the piece comes again.
"""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

# A space between two other white-space characters belongs to their run.
_INSIDE_RUN = re.compile(r"\s \s")
_BEFORE_RUN = re.compile(r"(?<=\S) ")
_ALONE = re.compile(r"(?<=\S) (?! )|(?<=[^\S ]) (?=\S)")
# Signs that begin with an apostrophe may be the end of a contraction.
_LETTERS_AND_SIGNS = re.compile(r"([A-Za-z\u00c0-\u024f]+)((?:[!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*)?)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_signs() -> list[str]:
    """The character by which a byte-level vocabulary writes each byte: itself if it can be seen, else one from 256 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in seen else next(spare)) for b in range(256)]


def cut_at_spaces(text: str) -> list[str]:
    """The text cut at single spaces, which belong to the pieces behind them and are left out.

    With a space put before each, pieces have the tokens that the text has with a space before it.
    That holds for byte-level BPE and for sentencepiece.
    """
    simple = text[:1] != " " and "  " not in text and not _INSIDE_RUN.search(text)
    return text.split(" ") if simple else _ALONE.split(text)


def byte_values(model: bytes) -> list[bytes]:
    """The bytes that each id of a byte-level BPE file stands for."""
    from tokenizers import Tokenizer

    byte_of = {ord(sign): b for b, sign in enumerate(_byte_signs())}
    vocabulary = Tokenizer.from_buffer(model).get_vocab(with_added_tokens=False)
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = token.translate(byte_of).encode("latin-1")
    return found


class Pieces(dict):
    """What ``find`` gives for each piece of text, found when first asked for; pieces that are no longer asked for are
    dropped in time."""

    def __init__(self, find: Callable[[str], T], most: int):
        super().__init__()
        self._find, self._most, self._older = find, most, {}

    def __missing__(self, piece: str) -> T:
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        found = self._older.get(piece) or self._find(piece)
        if len(piece) <= 200:
            self[piece] = found
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The string of a special token gives that token's id, as in the tokenizers library, or with
    ``special_as_text`` counts as ordinary text.
    """

    def __init__(self, model: bytes, cached_pieces: int = 500_000, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.encode_special_tokens = special_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        # White space before a special token is split by other rules, so such texts are encoded whole.
        self._special = [] if special_as_text else [token.content for token in added]
        self._bpe = self._tokenizer.model
        self._signs = dict(enumerate(_byte_signs()))
        self._first = Pieces(self._start, cached_pieces // 10)
        self._later = Pieces(self.after_space, cached_pieces)  # by the piece without the space before it

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _simple(self, space: str, piece: str) -> bytes | None:
        """The ids of Latin letters and signs behind them, which need no splitting rules; None for other pieces."""
        simple = _LETTERS_AND_SIGNS.fullmatch(piece)
        if not simple or not simple[1].isalpha():
            return None
        coded = (space + simple[1]).encode().decode("latin-1").translate(self._signs)
        ids = _packed([t.id for t in self._bpe.tokenize(coded)])
        return ids + self._first[simple[2]] if simple[2] else ids

    def _start(self, piece: str) -> bytes:
        return self._simple("", piece) or self._whole(piece)

    def after_space(self, piece: str) -> bytes:
        """The ids of a space and a piece."""
        simple = self._simple(" ", piece)
        if simple:
            return simple
        head, line_break, rest = piece.partition("\n")
        if line_break and head and rest and not head[-1].isspace() and not rest[0].isspace():
            return self._later[head] + self._first["\n"] + self._first[rest]
        return self._whole(" " + piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        coded = []
        for text in texts:
            if any(token in text for token in self._special):
                coded.append(self._whole(text))
                continue
            pieces = _BEFORE_RUN.split(text) if _INSIDE_RUN.search(text) else text.split(" ")
            coded.append(self._first[pieces[0]] + b"".join(map(self._later.__getitem__, pieces[1:])))
        return coded


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def kept_by_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` returns, made once in each Python worker and kept from one task to the next."""
    held = sys.modules.setdefault("flowtally_worker_values", types.ModuleType("flowtally_worker_values")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def worker_encoder(model: bytes) -> Encoder:
    """The encoder of this Python worker, with the pieces that it knows."""
    return kept_by_worker(hash(model), lambda: Encoder(model))
