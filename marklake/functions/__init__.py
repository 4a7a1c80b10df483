"""Column functions: periods, text folding and company-name canonicalisation."""

from marklake.functions.names import (
    NAME_RULES,
    canonical_name,
    contains_folded,
    matches_regex,
    rule_number,
    with_canonical_name,
)
from marklake.functions.periods import decade_of, range_bucket, year_of, year_start
from marklake.functions.text import casefold_nfkc, fold_text, is_ascii

__all__ = [
    "NAME_RULES",
    "canonical_name",
    "contains_folded",
    "casefold_nfkc",
    "decade_of",
    "fold_text",
    "is_ascii",
    "matches_regex",
    "range_bucket",
    "rule_number",
    "with_canonical_name",
    "year_of",
    "year_start",
]
