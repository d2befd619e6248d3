"""Text normalization for matching names and places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    translate,
)

from tillhouse.functions import ColumnOrName

_WHITESPACE = " \t\n\v\f\r"
_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and strip Spanish accents and combining marks."""
    unaccented = translate(lower(text), "áéíóúüñ", "aeiouun")
    return regexp_replace(unaccented, _COMBINING_MARKS, "")


def normalized(text: ColumnOrName) -> Column:
    """Apply `folded` and `trimmed`, then collapse repeated spaces."""
    return regexp_replace(trimmed(folded(text)), "  +", " ")


def first_word(text: ColumnOrName) -> Column:
    """Return the first space-delimited token, or null if there is none."""
    return regexp_substr(text, lit("[^ ]+"))
