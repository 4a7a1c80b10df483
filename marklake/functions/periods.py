"""Calendar periods and range buckets, all as built-in (codegen-friendly) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(date: Column | str) -> Column:
    """Calendar year of a date as bigint; NULL stays NULL."""
    return F.year(date).cast("bigint")


def decade_of(year: Column | str) -> Column:
    """First year of the decade: floor(year / 10) * 10, so 1869 gives 1860 and 1870 gives 1870."""
    y = F.col(year) if isinstance(year, str) else year
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("bigint")


def year_start(date: Column | str) -> Column:
    """First day of the date's calendar year, as a date (not a timestamp)."""
    return F.trunc(date, "year")


def range_bucket(x: Column | str, start: int, end: int, step: int = 1) -> Column:
    """Number of bounds start, start+step, ..., up to and including end, at or below x.

    NULL gives NULL.

    Values below ``start`` land in bucket 0 and values at or beyond the last bound land in
    the last bucket, so a layout keyed on it never loses a row.
    """
    v = F.col(x) if isinstance(x, str) else x
    n_bounds = len(range(start, end + 1, step))
    inside = F.floor((v.cast("bigint") - F.lit(start)) / F.lit(step)).cast("bigint") + F.lit(1)
    bucket = F.least(F.greatest(inside, F.lit(0).cast("bigint")), F.lit(n_bounds).cast("bigint"))
    return F.when(v.isNull(), F.lit(None).cast("bigint")).otherwise(bucket)
