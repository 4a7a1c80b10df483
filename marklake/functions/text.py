"""Unicode-aware text folding.

Two folds are used across the library:

* ``casefold_nfkc``: NFKC normalisation followed by full case folding (accents kept). Name
  rules test their needles against it.
* ``fold_text``: the same, then trimmed, with every run of white space collapsed to one
  space. Mark texts and addresses are compared in this form.

For pure-ASCII text NFKC is the identity and full case folding is ``lower``, so those rows
are folded by JVM expressions. Only rows holding non-ASCII characters reach the Arrow UDF,
whose input is masked to NULL for every other row, so Python sees a NULL for the vast
majority of rows and never holds more than one Arrow batch.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python helpers inside the task closures, so executors need not have
# the package installed to run the fold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ASCII characters that Python's str.split() treats as white space.
_ASCII_SPACE_RUN = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]+"


def _casefold_one(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold()


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@F.pandas_udf(T.StringType())
def _casefold_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([_casefold_one(t) for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([_fold_one(t) for t in texts], dtype=object)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii(text: Column | str) -> Column:
    """True when every character is ASCII (UTF-8 byte length equals character length)."""
    t = _col(text)
    return F.octet_length(t) == F.length(t)


def casefold_nfkc(text: Column | str) -> Column:
    """NFKC-normalised, fully case-folded text; NULL stays NULL."""
    t = _col(text)
    ascii_row = is_ascii(t)
    return F.when(ascii_row, F.lower(t)).otherwise(
        _casefold_udf(F.when(ascii_row, F.lit(None).cast("string")).otherwise(t))
    )


def fold_text(text: Column | str) -> Column:
    """NFKC + full case folding, trimmed, white-space runs collapsed to one space."""
    t = _col(text)
    ascii_row = is_ascii(t)
    ascii_fold = F.trim(F.regexp_replace(F.lower(t), _ASCII_SPACE_RUN, " "))
    return F.when(ascii_row, ascii_fold).otherwise(
        _fold_udf(F.when(ascii_row, F.lit(None).cast("string")).otherwise(t))
    )
