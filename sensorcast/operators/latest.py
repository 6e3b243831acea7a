"""Keep-one-row-per-key operators.

Both are written as aggregations with ``max_by`` rather than as a window over
the key: the aggregation combines map-side, so each task ships at most one row
per key to the shuffle, however many batches repeat that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` must make rows of a key distinct unless the rows are copies;
    ties between copies are harmless. Output columns are ``keys``, then
    ``values`` (default: all other columns), then ``order``.
    """
    keys = list(keys)
    order = list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    payload = F.struct(*[F.col(c) for c in list(values) + order])
    ranking = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ranking).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(values) + order])


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    order = list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    payload = F.struct(*[F.col(c) for c in list(values) + order])
    ranking = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(payload, ranking).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(values) + order])
