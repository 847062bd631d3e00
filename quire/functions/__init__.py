"""Column-level functions shared by the operators."""

from quire.functions.maps import histogram_entries, sorted_entries
from quire.functions.text import (blank_to_null, is_missing, is_valid_boolean, parse_boolean,
                                  shown_boolean, shown_text)

__all__ = ["blank_to_null", "is_missing", "is_valid_boolean", "parse_boolean", "shown_boolean",
           "shown_text", "histogram_entries", "sorted_entries"]
