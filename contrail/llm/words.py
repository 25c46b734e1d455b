"""The word definition that the text operators share."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_RE = re.compile(WORD)


def word_array(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fixed fold of documents that models never learn from.

    A document without an id is not held out, and models don't learn from it
    either (see ``learnable``).
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def learnable(doc_id: Column, folds: int = 5) -> Column:
    return doc_id.isNotNull() & ~held_out(doc_id, folds)
