"""Regression forests per station, fitted and scored as grouped Spark jobs.

Each station's model is a random forest of regression trees (Breiman, 2001):
every tree is grown on a bootstrap sample of the station's training rows,
tries every feature at every split, minimises the squared error, and grows
until its leaves are pure or hold identical rows. A station's rows are a
bounded daily series, so one station is one group of a
``groupBy(station).applyInArrow`` job; all stations train in one job.

Inside a group the trees are grown level by level for all trees at once with
NumPy: samples are sorted once per feature and stay so from level to level, and
cumulative sums give the error of every candidate split.
Randomness comes only from (seed, station, tree number), and rows are sorted
by date first, so partitioning or input order never changes a tree.

Trees are kept as a table with one row per station and tree: parallel arrays
of split feature, threshold, left child and node value. Children are created
in pairs, so a node's right child is always the one after its left child.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TREE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("left", T.ArrayType(T.IntegerType())),
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("train_rows", T.LongType()),
    ]
)

#: The fields that each node of a tree has.
TREE_FIELDS = ("feature", "threshold", "left", "value")

# Bound on samples x features handled per block of trees, to cap a task's memory.
_BLOCK_CELLS = 4_000_000

#: Forests that a task grows or reads on average, at most.
FORESTS_PER_TASK = 32

# Relative tolerance under which two split scores count as equal.
_TIE = 1e-10


def station_key(station_id: str) -> int:
    """A stable 64-bit number for a station id (independent of Python's hash seed)."""
    return int.from_bytes(hashlib.sha256(station_id.encode("utf-8")).digest()[:8], "big")


def _words(number: int) -> list[int]:
    """A non-negative integer as 32-bit words, lowest first; seeds are made of these."""
    return [number & 0xFFFFFFFF, *(_words(number >> 32) if number >> 32 else [])]


def bootstrap_counts(n: int, trees: Sequence[int], seed: int, key: int) -> np.ndarray:
    """How often each row is drawn into each tree's bootstrap sample (n draws with replacement)."""
    start = _words(seed) + _words(key)
    drawn = np.empty((len(trees), n), dtype=np.int64)
    for i, t in enumerate(trees):
        source = np.random.SeedSequence(np.array(start + _words(int(t)), np.uint32))
        drawn[i] = np.random.Generator(np.random.PCG64(source)).integers(0, n, n)
    drawn += n * np.arange(len(trees))[:, None]
    return np.bincount(drawn.ravel(), minlength=drawn.size).reshape(drawn.shape).astype(np.float64)


def _kept(order: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The entries of ``order`` marked in ``which``, which has as many in every line."""
    return order.ravel().take(np.flatnonzero(which)).reshape(len(order), -1)


def grow_trees(X: np.ndarray, y: np.ndarray, counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Grow one regression tree per row of ``counts`` (bootstrap weights of the rows of X).

    A sample is a row in a tree. ``order`` has a line per feature with the samples
    of all open nodes: node by node, and within a node by the feature's value. It is
    sorted once. A split takes out those that go left, then those that go right,
    which keeps both in order.
    """
    n, p = X.shape
    n_trees = counts.shape[0]
    tree_of, row = np.nonzero(counts)
    weight, label = counts[tree_of, row], y[row]
    total = weight * label
    sample = np.full((n, n_trees), -1)
    sample[row, tree_of] = np.arange(len(row))
    order = sample[np.argsort(X, axis=0, kind="stable").T].transpose(0, 2, 1)
    order = _kept(order, order >= 0)
    # Only features that repeat a value need to be searched for cuts between equal ones.
    repeating = [f for f in range(p) if len(np.unique(X[:, f])) < n]

    # The open nodes, and how many samples each has. Roots are nodes 0..n_trees-1.
    node, size = np.arange(n_trees), np.bincount(tree_of, minlength=n_trees)
    n_nodes = n_trees
    value = [np.bincount(tree_of, total, n_trees) / np.bincount(tree_of, weight, n_trees)]
    splits = []
    start = np.cumsum(size) - size
    mixed = np.minimum.reduceat(label, start) < np.maximum.reduceat(label, start)
    if not mixed.all():
        order = _kept(order, mixed[tree_of[order]])
        node, size = node[mixed], size[mixed]
    while node.size:
        width = order.shape[1]
        start = np.cumsum(size) - size
        last = start + size - 1
        # Weight and labels left of a cut after each sample, and right of it.
        lw, ly = np.cumsum(weight[order], axis=1), np.cumsum(total[order], axis=1)
        base_w, base_y = np.zeros(node.size), np.zeros((p, node.size))
        base_w[1:], base_y[:, 1:] = lw[0, last[:-1]], ly[:, last[:-1]]
        all_w, all_y = lw[0, last] - base_w, ly[0, last] - base_y[0]
        lw -= np.repeat(base_w, size)
        ly -= np.repeat(base_y, size, axis=1)
        rw = np.repeat(all_w, size) - lw
        rw[:, last] = 1.0
        score = np.repeat(all_y, size) - ly
        score *= score
        score /= rw
        score += ly * ly / lw
        # Cuts fall only between different values of one node.
        score[:, last] = -np.inf
        for f in repeating:
            x = X[row[order[f]], f]
            score[f, np.flatnonzero(x[1:] == x[:-1])] = -np.inf

        # Among the best splits (equal up to rounding) the lowest feature, then the
        # lowest cut, wins. Nodes of identical rows have none.
        best = np.maximum.reduceat(score.max(axis=0), start)
        floor = np.where(np.isfinite(best), best - _TIE * np.abs(best), np.inf)
        hits = np.flatnonzero(score >= np.repeat(floor, size))[::-1]
        chosen = np.full(node.size, -1)
        chosen[np.repeat(np.arange(node.size), size)[hits % width]] = hits
        split = chosen >= 0
        f, at = np.divmod(chosen[split], width)
        lo, hi = X[row[order[f, at]], f], X[row[order[f, at + 1]], f]
        cut = (lo + hi) / 2.0
        cut = np.where(cut >= hi, lo, cut)
        kids = n_nodes + 2 * np.arange(f.size)
        n_nodes += 2 * f.size
        splits.append((node[split], f, cut, kids))
        value.append(np.stack([ly[f, at] / lw[f, at], (all_y[split] - ly[f, at]) / rw[f, at]], axis=1).ravel())

        # Samples go on to a child whose labels differ; the rest stop here.
        feature, limit = np.zeros(node.size, np.int64), np.zeros(node.size)
        feature[split], limit[split] = f, cut
        here = order[0]
        goes_left = X[row[here], np.repeat(feature, size)] <= np.repeat(limit, size)
        side, open_nodes, sizes = np.zeros(len(row), np.int8), [], []
        for number, (goes, kid) in enumerate(((goes_left, kids), (~goes_left, kids + 1)), 1):
            low = np.minimum.reduceat(np.where(goes, label[here], np.inf), start)
            high = np.maximum.reduceat(np.where(goes, label[here], -np.inf), start)
            mixed = split & (low < high)
            side[here[goes & np.repeat(mixed, size)]] = number
            open_nodes.append(kid[mixed[split]])
            sizes.append(np.add.reduceat(goes, start, dtype=np.int64)[mixed])
        sides = np.take(side, order, mode="clip")
        order = np.concatenate([_kept(order, sides == 1), _kept(order, sides == 2)], axis=1)
        node, size = np.concatenate(open_nodes), np.concatenate(sizes)

    feature, left, owner = np.full((3, n_nodes), -1)
    threshold = np.zeros(n_nodes)
    owner[:n_trees] = np.arange(n_trees)
    for parents, f, cut, kids in splits:
        feature[parents], threshold[parents], left[parents] = f, cut, kids
        owner[kids] = owner[kids + 1] = owner[parents]
    # Number the nodes of each tree from 0.
    by_tree = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_tree], np.arange(n_trees + 1))
    local = np.empty(n_nodes, np.int64)
    local[by_tree] = np.arange(n_nodes) - bounds[owner[by_tree]]
    left = np.where(left >= 0, local[left], -1)
    columns = {
        "feature": feature[by_tree].astype(np.int32),
        "threshold": threshold[by_tree],
        "left": left[by_tree].astype(np.int32),
        "value": np.concatenate(value)[by_tree],
    }
    return [{c: x[a:b] for c, x in columns.items()} for a, b in zip(bounds[:-1], bounds[1:])]


def fit_forest(X: np.ndarray, y: np.ndarray, trees: int, seed: int, key: int) -> list[dict[str, np.ndarray]]:
    """A forest of ``trees`` trees; trees are grown in blocks to bound memory."""
    n, p = X.shape
    per_block = max(1, _BLOCK_CELLS // max(1, n * p))
    out: list[dict[str, np.ndarray]] = []
    for start in range(0, trees, per_block):
        ids = list(range(start, min(trees, start + per_block)))
        out.extend(grow_trees(X, y, bootstrap_counts(n, ids, seed, key)))
    return out


class Forest(NamedTuple):
    """All trees of a forest, one after another in a single array per field, and where each starts.

    A leaf is its own left child, and every row goes left there.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, sizes: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, value: np.ndarray) -> Forest:
        """From the fields of trees with so many nodes each."""
        roots, leaf = np.cumsum(sizes) - sizes, feature < 0
        left = np.where(leaf, np.arange(len(leaf)), left + np.repeat(roots, sizes))
        return cls(roots, np.where(leaf, 0, feature).astype(np.int64), np.where(leaf, np.inf, threshold), left, value)

    @classmethod
    def stored(cls, trees: pa.Table) -> Forest:
        """From the rows of one station in the tree table."""
        trees = trees.take(pc.sort_indices(trees.column("tree")))
        fields = (pc.list_flatten(trees.column(c)).to_numpy() for c in TREE_FIELDS)
        return cls.joined(pc.list_value_length(trees.column("feature")).to_numpy().astype(np.int64), *fields)

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Mean prediction over the trees for each row of X, which has no NaN."""
        rows = np.arange(len(X))
        at = np.repeat(self.roots[:, None], len(X), axis=1)
        while True:
            to = self.left[at] + (X[rows, self.feature[at]] > self.threshold[at])
            if np.array_equal(to, at):
                return self.value[at].mean(axis=0)
            at = to


def predict_forest(forest: Sequence[dict[str, np.ndarray]], X: np.ndarray) -> np.ndarray:
    """Mean prediction over the trees for each row of X."""
    sizes = np.array([len(t["feature"]) for t in forest])
    return Forest.joined(sizes, *(np.concatenate([t[c] for t in forest]) for c in TREE_FIELDS)).predict(X)


def group_partitions(df: DataFrame, forests: int = 0) -> int:
    """Partitions for a CPU-heavy grouped Python stage with so many forests: at least four per core.

    Their number grows with the forests, so that a task takes no longer on a larger network.

    The groups are hash-partitioned explicitly, because adaptive execution
    would otherwise merge the small shuffle into a few tasks and run every
    station's fit in a few Python workers. The number is never the configured one:
    rows that a window has already dealt by station into that many partitions would
    not be dealt again, and then these would be merged.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 4 * spark.sparkContext.defaultParallelism, forests // FORESTS_PER_TASK) + 1


def _matrix(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Columns as floats, a null as NaN."""
    return np.column_stack([rows.column(c).cast(pa.float64()).to_numpy() for c in columns])


def fit_grouped(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 400,
    seed: int = 42,
    by: str = "station_id",
    stations: int = 0,
) -> DataFrame:
    """Fit one forest per station in one job: a table with a row per station and tree.

    ``stations`` tells about how many there are; the fit is spread over the more tasks.
    """
    features = list(features)

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("date", "city") if c in rows.column_names] or by)
        station = str(rows.column(by)[0])
        forest = fit_forest(_matrix(rows, features), _matrix(rows, [label])[:, 0], trees, seed, station_key(station))
        # Whole arrays are handed over: making a list for each tree would take as long as scoring them.
        ends = np.cumsum([0, *(len(t["feature"]) for t in forest)]).astype(np.int32)
        return pa.table(
            {
                "station_id": pa.array([station] * len(forest), pa.string()),
                "tree": np.arange(len(forest), dtype=np.int32),
                **{c: pa.ListArray.from_arrays(ends, np.concatenate([t[c] for t in forest])) for c in TREE_FIELDS},
                "train_rows": np.full(len(forest), rows.num_rows, np.int64),
            }
        )

    columns = [by, label, *features] + [c for c in ("date", "city") if c in train.columns]
    rows = train.select(*columns)
    return rows.repartition(group_partitions(rows, stations), by).groupBy(by).applyInArrow(fit, TREE_SCHEMA)


def _with_numbers(rows: pa.Table, numbers: dict[str, Sequence[float | None]]) -> pa.Table:
    """``rows`` with further columns of floats."""
    for name, values in numbers.items():
        rows = rows.append_column(name, pa.array(values, pa.float64()))
    return rows


def score_stepwise(
    rows: DataFrame, forests: DataFrame, models: DataFrame, lags: Sequence[str], keys: Sequence[str], by: str = "station_id"
) -> DataFrame:
    """Predict each station's rows in the order of ``step``; each prediction is the first lag of the next row.

    All rows of a station carry the same starting ``lags``, newest first. ``models`` has one row per station. Returns
    ``keys``, the lags that each row was predicted with, and ``pm2_5_pred``. A null
    feature gives a null prediction, and then the lags stay as they are.
    """
    keys, lags = list(keys), list(lags)
    numbers = [T.StructField(c, T.DoubleType()) for c in (*lags, "pm2_5_pred")]
    schema = T.StructType([rows.schema[k] for k in keys] + numbers)

    def score(days: pa.Table, trees: pa.Table) -> pa.Table:
        if not days.num_rows or not trees.num_rows:
            return _with_numbers(days.select(keys).slice(0, 0), {f.name: [] for f in numbers})
        days = days.sort_by("step")
        forest, features = Forest.stored(trees), trees.column("features")[0].as_py()
        X = np.zeros((days.num_rows, len(features)))
        known = [k for k, f in enumerate(features) if f not in lags]
        X[:, known] = _matrix(days, [features[k] for k in known])
        places = [(k, lags.index(f)) for k, f in enumerate(features) if f in lags]
        state, found = [days.column(c)[0].as_py() for c in lags], []
        for x in X:
            for k, lag in places:
                x[k] = np.nan if state[lag] is None else state[lag]
            guess = None if np.isnan(x).any() else float(forest.predict(x[None])[0])
            found.append([*state, guess])
            if guess is not None:
                state = [guess, *state[:-1]]
        return _with_numbers(days.select(keys), dict(zip([f.name for f in numbers], zip(*found))))

    parts = group_partitions(rows, models.count())
    left, right = (df.repartition(parts, by).groupBy(by) for df in (rows, forests))
    scored = left.cogroup(right).applyInArrow(score, schema)
    return scored.withColumn("pm2_5_pred", F.nanvl("pm2_5_pred", F.lit(None).cast("double")))


def score_grouped(
    rows: DataFrame,
    forests: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    by: str = "station_id",
) -> DataFrame:
    """Predict every row with its station's forest, using the model's saved feature order.

    ``models`` has one row per station with ``features`` (ordered names). The
    list travels with the station's trees (stored on each tree row when the
    forests carry it, else joined from ``models``), so nothing per station
    passes through the Spark driver. A row with a null in any of its model's features
    gets a null prediction. Rows and trees meet in a cogroup by station, so
    each task holds one station's trees.
    """
    keys = list(keys)
    names = models.select(F.explode(F.coalesce("features", F.array().cast("array<string>"))).alias("f"))
    needed = sorted(r.f for r in names.distinct().collect() if r.f in rows.columns)
    schema = T.StructType([rows.schema[k] for k in keys] + [T.StructField("pm2_5_pred", T.DoubleType())])

    def score(days: pa.Table, trees: pa.Table) -> pa.Table:
        features = (trees.column("features")[0].as_py() or []) if trees.num_rows else []
        found = np.full(days.num_rows, np.nan)
        if days.num_rows and features and all(f in days.column_names for f in features):
            X = _matrix(days, features)
            known = ~np.isnan(X).any(axis=1)
            if known.any():
                found[known] = Forest.stored(trees).predict(X[known])
        return _with_numbers(days.select(keys), {"pm2_5_pred": found})

    left = rows.select(*dict.fromkeys([*keys, by, *needed]))
    tree_columns = [by, "tree", "feature", "threshold", "left", "value"]
    if "features" in forests.columns:
        right = forests.select(*tree_columns, "features")
    else:
        right = forests.select(*tree_columns).join(models.select(by, "features"), by, "inner")
    parts = group_partitions(left, models.count())
    left = left.repartition(parts, by)
    right = right.repartition(parts, by)
    scored = left.groupBy(by).cogroup(right.groupBy(by)).applyInArrow(score, schema)
    return scored.withColumn("pm2_5_pred", F.nanvl("pm2_5_pred", F.lit(None).cast("double")))
