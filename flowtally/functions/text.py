"""Splitting text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: every run of characters other than ASCII letters, digits and underscore.
# Accented, non-Latin and full-width letters therefore split words, as Java's \W does.
WORD_SEPARATORS = r"[^A-Za-z0-9_]+"


def split_words(text: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Lower-case (full Unicode) and split into words, dropping empty pieces."""
    return F.array_remove(F.split(F.lower(text), separators, -1), "")
