"""Joins in which null is a key like any other, and the check that comes before a broadcast."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, to_json

_MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` are small enough to be sent to every executor. This computes them."""
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner, left, semi or anti equi-join in which null keys match, as they do in ``groupBy``. Keys appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    matches = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), matches, how).drop(
        *aliases.values()
    )
