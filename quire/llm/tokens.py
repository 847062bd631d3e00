"""Words of a text as every operator of this package sees them."""

from __future__ import annotations


def ascii_lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z lower-cased; NULL has none.

    ``bytes.split`` separates at exactly space, tab, line feed, vertical tab,
    form feed and carriage return, and ``bytes.lower`` changes A-Z alone.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
