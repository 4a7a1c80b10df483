"""Column helpers that shape how Catalyst evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """``value`` produced by a one-element explode, for use in ``select``.

    Catalyst pushes filters below projections by substituting each alias with its
    definition, so a filter on a column derived from an expensive expression (a CSV
    parse, the name-rule test) would evaluate it again. Under a Generate node the value
    is an attribute that filters cannot see through, so it is computed once per row;
    filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))
