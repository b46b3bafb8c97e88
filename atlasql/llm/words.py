"""Words of a text as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of characters other than the space and
    0x09 to 0x0D.  An empty array for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.  Spark evaluates an
    expression again wherever a lambda names it; a lambda's own variable holds
    the result."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
