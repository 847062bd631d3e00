"""Column functions for form text: blanks, boolean words and shown values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a form field may hold that stand for "no value": the empty string and
# the literal None that an untouched field shows.
BLANK_TEXTS = ("", "None")

# Words accepted as a boolean, compared after lower-casing and stripping
# surrounding white space.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL, '' and exactly 'None' become NULL; other text is kept byte for byte."""
    c = _col(c)
    return F.when(~c.isin(*BLANK_TEXTS), c)


def is_missing(c: Column | str) -> Column:
    """True when a required field is NULL or the empty string ('None' is present)."""
    c = _col(c)
    return c.isNull() | (c == "")


def _folded(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def parse_boolean(c: Column | str) -> Column:
    """Boolean form text to a boolean.

    Blank text (see :func:`blank_to_null`) gives NULL, a boolean word gives
    true or false, and any other text gives NULL; pair it with
    :func:`is_valid_boolean` to tell the two NULLs apart.
    """
    v = _folded(blank_to_null(c))
    return (F.when(v.isin(*TRUE_WORDS), F.lit(True))
            .when(v.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def is_valid_boolean(c: Column | str) -> Column:
    """False only for non-blank text that is not a boolean word."""
    b = blank_to_null(c)
    return b.isNull() | _folded(b).isin(*TRUE_WORDS, *FALSE_WORDS)


def shown_text(c: Column | str) -> Column:
    """Text of a stored value as the edit form shows it: NULL as 'None'."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def shown_boolean(c: Column | str) -> Column:
    """A stored boolean as the form shows it: 'True', 'False' or 'None'."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("None"))
            .when(c, F.lit("True")).otherwise(F.lit("False")))
