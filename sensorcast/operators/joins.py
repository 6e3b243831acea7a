"""Join operators.

``hot_key_join`` is the skew-safe equi-join used wherever a fact table meets a
small per-key dimension and a single key may carry a large share of the fact
rows (one sensor file holding a third of all lines, say). Fact rows of every key
are spread over a fixed number of salt values, and each dimension row is repeated
for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.schemas import ROW_KEY

# Join tasks that the rows of one key are spread over.
SALTS = 64


def hot_key_join(
    facts: DataFrame,
    dims: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Equi-join ``facts`` to ``dims`` (at most one row per key) without a hot task.

    ``salt_by`` is a column that is unique per fact row (for example a line id);
    hashing it gives each fact row a deterministic salt, so a retried task sends
    every row to the same place. ``how`` is inner or left.
    """
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)).cast("int"))
    salted_dims = dims.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_dims, [*keys, "_salt"], how).drop("_salt")


def join_labels_features(labels: DataFrame, features: DataFrame, suffix: str = "_wx") -> DataFrame:
    """Inner join of daily labels to daily features on their shared row-key columns.

    ``station_id`` and ``date`` are required on both sides; ``city`` joins too
    when both sides have it. Other columns present on both sides keep the left
    value under its name and the right one with ``suffix``.
    """
    for side, df in (("labels", labels), ("features", features)):
        missing = [c for c in ("station_id", "date") if c not in df.columns]
        if missing:
            raise ValueError(f"{side} lack join columns {missing}")
    keys = [c for c in ROW_KEY if c in labels.columns and c in features.columns]
    clashes = [c for c in features.columns if c in labels.columns and c not in keys]
    right = features.withColumnsRenamed({c: c + suffix for c in clashes}) if clashes else features
    return labels.join(right, keys, "inner")
