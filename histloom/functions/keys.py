"""Join predicates on the entity key.

Two matching rules occur.  Merge and audit rules use plain SQL equality, so a
NULL in the key matches nothing (three-valued logic).  Grouping rules, such as
ranking landed rows, put NULL with NULL; their joins use null-safe equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_equal(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """``left.k = right.k`` for every key column; NULL never matches."""
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in key])


def key_null_safe(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """``left.k <=> right.k`` for every key column; NULL matches NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def key_not_null(key: list[str]) -> Column:
    """True when no key column is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
