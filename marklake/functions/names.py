"""Company-name canonicalisation by ordered rules.

Registers spell one company many ways ("MOLSON BREWERIES", "Molson Canada 2005", ...).
A fixed, ordered list of rules maps such spellings to one canonical name; the first rule
that matches wins, and names that no rule matches (and NULL) pass through untouched.

* A ``substring`` rule matches when its needle occurs in the NFKC-normalised, fully
  case-folded name (accents kept).
* A ``regex`` rule searches the raw name, unanchored unless the pattern anchors itself,
  ignoring case in the Unicode sense, with ``.`` matching anything but a line feed.

The rule test runs as one JVM ``CASE`` expression; only names holding non-ASCII
characters need the Python fold (see ``marklake.functions.text``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.functions.columns import computed_once
from marklake.functions.text import casefold_nfkc, is_ascii


@dataclass(frozen=True)
class NameRule:
    kind: str  # "substring" or "regex"
    pattern: str
    canonical: str
    # For regex rules: a lower-case literal that every match on a pure-ASCII name contains.
    # It lets ASCII names skip the regex with a plain substring test; None disables that.
    ascii_literal: str | None = None


# The default rules, in priority order: (kind, pattern, canonical company name[, literal
# every pure-ASCII regex match contains]).
NAME_RULES: tuple[NameRule, ...] = tuple(
    NameRule(*r)
    for r in (
        ("substring", "911979", "Shoppers Drug Mart"),
        ("substring", "canada post", "Canada Post Corporation"),
        ("substring", "loblaw", "Loblaws Inc."),
        ("substring", "molson", "Molson Canada"),
        ("regex", "canadia.*tire", "Canadian Tire Corporation", "canadia"),
        ("substring", "anheuser", "Anheuser Busch"),
        ("substring", "kellogg", "Kellogg Company"),
        ("regex", "proctor.*gamble", "Proctor & Gamble", "proctor"),
        ("substring", "imperial tobacco", "Imperial Tobacco"),
        ("regex", "rothman.*ben.*hedge", "Rothmans, Benson & Hedges Inc.", "rothman"),
        ("regex", "engineers canada|canadian council of professional engineers", "Engineers Canada", "engineers"),
        ("substring", "lidl stiftung", "Lidl Stiftung & Co. KG"),
        ("substring", "royal bank of canada", "Royal Bank of Canada"),
        ("substring", "dundee corporation", "Dundee Corporation"),
        ("regex", "lg (?:display|corp|electronics)", "LG Corporation", "lg "),
        ("substring", "l'oreal", "L'OREAL"),
        ("substring", "unilever", "Unilever PLC"),
        ("regex", "^apple inc", "Apple Inc.", "apple inc"),
        ("substring", "glaxo", "GSK PLC"),
        ("regex", "^\\W*IGT", "IGT Global Solutions Corporation", "igt"),
        ("substring", "victoria's secret", "Victoria's Secret & Co."),
        ("substring", "spin master ltd", "Spin Master Ltd."),
        ("substring", "mercedes-benz", "Mercedes-Benz Group AG"),
        ("substring", "sherwin-williams", "The Sherwin-Williams Company"),
        ("regex", "nestl[e|é|É]", "Nestlé S.A.", "nestl"),
        ("substring", "novartis", "Novartis"),
        ("substring", "bank of nova scotia", "The Bank of Nova Scotia"),
        ("substring", "target brands", "Target Brands, Inc."),
        ("substring", "telus", "Telus Corporation"),
        ("substring", "nintendo", "Nintendo Co., Ltd."),
        ("substring", "wal-mart", "Wal-Mart Stores, Inc."),
        ("substring", "canadian imperial bank", "Canadian Imperial Bank of Commerce"),
        ("substring", "maple leaf food", "Maple Leaf Foods Inc."),
    )
)

# Java regex flags: i = ignore case, u = Unicode case folding, d = only \n ends a line.
_REGEX_FLAGS = "(?iud)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_folded(text: Column | str, needle: str, folded: Column | None = None) -> Column:
    """Literal substring test after NFKC normalisation and full case folding (accents kept)."""
    return (casefold_nfkc(_col(text)) if folded is None else folded).contains(needle)


def matches_regex(text: Column | str, pattern: str) -> Column:
    """Unanchored search ignoring case (Unicode), ``.`` matching anything but a line feed."""
    return _col(text).rlike(_REGEX_FLAGS + pattern)


def _condition(rule: NameRule, raw: Column, folded: Column, ascii_name: Column | None = None) -> Column:
    if rule.kind == "substring":
        return contains_folded(raw, rule.pattern, folded)
    if rule.kind == "regex":
        search = matches_regex(raw, rule.pattern)
        if rule.ascii_literal is None:
            return search
        # For an ASCII name the fold is its lower case, so a missing literal rules out a
        # match; other names always run the regex (Unicode case variants may match).
        ascii_row = is_ascii(raw) if ascii_name is None else ascii_name
        return (folded.contains(rule.ascii_literal) | ~ascii_row) & search
    raise ValueError(f"unknown rule kind: {rule.kind!r}")


def rule_number(
    raw: Column | str,
    rules: Sequence[NameRule] = NAME_RULES,
    folded: Column | None = None,
    ascii_name: Column | None = None,
) -> Column:
    """1-based number of the first rule matching the name, NULL when none (or NULL) matches.

    ``folded`` and ``ascii_name`` may carry an already computed ``casefold_nfkc(raw)`` and
    ``is_ascii(raw)`` so they are not recomputed for every rule.
    """
    raw_c = _col(raw)
    folded_c = casefold_nfkc(raw_c) if folded is None else folded
    expr = None
    for i, rule in enumerate(rules, start=1):
        cond = _condition(rule, raw_c, folded_c, ascii_name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def canonical_for_rule(number: Column | str, rules: Sequence[NameRule] = NAME_RULES) -> Column:
    """The canonical name a rule number stands for (NULL for NULL)."""
    names = F.array(*[F.lit(r.canonical) for r in rules])
    return F.get(names, _col(number) - F.lit(1))


def canonical_name(raw: Column | str, rules: Sequence[NameRule] = NAME_RULES) -> Column:
    """Canonical company name: the first matching rule's name, else the raw name unchanged."""
    raw_c = _col(raw)
    number = rule_number(raw_c, rules)
    return F.coalesce(canonical_for_rule(number, rules), raw_c)


def with_canonical_name(
    df: DataFrame,
    raw_col: str,
    out_col: str,
    rules: Sequence[NameRule] = NAME_RULES,
    rule_col: str | None = None,
) -> DataFrame:
    """Adds ``out_col`` (and optionally the firing rule number) computed from ``raw_col``.

    The folded name and the rule number are each materialised once as columns, so the
    fold runs once per row rather than once per substring rule, and the 33 tests run once
    even when a later filter on the canonical name is pushed down (``computed_once``).
    """
    fold_tmp = f"__fold_{out_col}"
    ascii_tmp = f"__ascii_{out_col}"
    number = rule_col or f"__rule_{out_col}"
    prepared = df.withColumn(ascii_tmp, is_ascii(raw_col)).withColumn(fold_tmp, casefold_nfkc(raw_col))
    numbered = prepared.select(
        "*", computed_once(rule_number(raw_col, rules, F.col(fold_tmp), F.col(ascii_tmp))).alias(number)
    )
    out = numbered.withColumn(out_col, F.coalesce(canonical_for_rule(number, rules), F.col(raw_col))).drop(
        fold_tmp, ascii_tmp
    )
    return out if rule_col else out.drop(number)
