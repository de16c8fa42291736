"""Word rules that the text operators share.

Arrays that are costly to make are taken apart with the outer forms of explode:
for the plain ones, the optimiser adds a filter that makes the array once more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space ones.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD_PATTERN)


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z in lower case; none for a null.

    Bytes have just the rules wanted: only A-Z change case, and only the six
    ASCII white-space characters part words."""
    return (text or "").encode().lower().split()


def words_column(text: Column) -> Column:
    """The words of ``text`` as an array; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")
