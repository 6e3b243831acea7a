"""The grouped forest builder against a plain recursive tree builder on small made-up data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorcast.operators import forest as FR
from sensorcast.operators.series import chronological_split


def _brute_tree(X, y, w, idx):
    """Recursive CART on weighted rows: best squared-error split over all features, midpoint cut."""
    ys, ws = y[idx], w[idx]
    value = float((ws * ys).sum() / ws.sum())
    if np.all(ys == ys[0]):
        return ("leaf", value)
    candidates = []
    for f in range(X.shape[1]):
        xs = X[idx, f]
        order = np.argsort(xs, kind="stable")
        xo, yo, wo = xs[order], ys[order], ws[order]
        for k in range(len(idx) - 1):
            if xo[k] == xo[k + 1]:
                continue
            lw, ly = wo[: k + 1].sum(), (wo[: k + 1] * yo[: k + 1]).sum()
            rw, ry = wo[k + 1 :].sum(), (wo[k + 1 :] * yo[k + 1 :]).sum()
            cut = (xo[k] + xo[k + 1]) / 2
            if cut >= xo[k + 1]:
                cut = xo[k]
            candidates.append((ly * ly / lw + ry * ry / rw, f, cut))
    best = None
    if candidates:
        top = max(c[0] for c in candidates)
        best = next(c for c in candidates if c[0] >= top - 1e-10 * abs(top))
    if best is None:
        return ("leaf", value)
    _, f, cut = best
    go = X[idx, f] <= cut
    return ("split", f, cut, _brute_tree(X, y, w, idx[go]), _brute_tree(X, y, w, idx[~go]))


def _brute_predict(node, x):
    while node[0] == "split":
        node = node[3] if x[node[1]] <= node[2] else node[4]
    return node[1]


def test_trees_match_a_recursive_builder():
    rng = np.random.default_rng(7)
    X = np.round(rng.normal(size=(30, 4)), 1)
    y = np.round(X[:, 0] * 3 + rng.normal(size=30), 1)
    counts = FR.bootstrap_counts(30, range(12), seed=42, key=FR.station_key("st-a"))
    trees = FR.grow_trees(X, y, counts)
    probe = np.round(rng.normal(size=(50, 4)), 2)
    for t, c in zip(trees, counts):
        idx = np.flatnonzero(c)
        brute = _brute_tree(X, y, c, idx)
        want = np.array([_brute_predict(brute, x) for x in probe])
        got = FR.predict_forest([t], probe)
        np.testing.assert_allclose(got, want, rtol=0, atol=1e-9)


def test_forest_is_deterministic_and_bounded():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 5))
    y = X[:, 1] * 10 + rng.normal(size=40)
    a = FR.fit_forest(X, y, 50, 42, FR.station_key("s"))
    b = FR.fit_forest(X, y, 50, 42, FR.station_key("s"))
    pa, pb = FR.predict_forest(a, X), FR.predict_forest(b, X)
    np.testing.assert_array_equal(pa, pb)
    assert pa.min() >= y.min() and pa.max() <= y.max()
    other = FR.predict_forest(FR.fit_forest(X, y, 50, 42, FR.station_key("t")), X)
    assert not np.array_equal(pa, other)


def test_forest_beats_the_mean_on_a_learnable_signal():
    rng = np.random.default_rng(11)
    X = rng.uniform(0, 100, size=(120, 6))
    y = 0.8 * X[:, 0] + 0.2 * X[:, 3] + rng.normal(scale=3, size=120)
    forest = FR.fit_forest(X[:96], y[:96], 100, 42, FR.station_key("s"))
    mae = np.abs(FR.predict_forest(forest, X[96:]) - y[96:]).mean()
    base = np.abs(y[:96].mean() - y[96:]).mean()
    assert mae < 0.5 * base


def test_stored_rows_in_any_order_predict_as_the_grown_trees():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(30, 3))
    forest = FR.fit_forest(X, np.round(X[:, 0]), 20, 42, FR.station_key("s"))
    rows = [{"tree": k, **{c: x.tolist() for c, x in tree.items()}} for k, tree in enumerate(forest)]
    stored = pa.concat_tables([pa.Table.from_pylist(rows[10:][::-1]), pa.Table.from_pylist(rows[:10])])
    np.testing.assert_array_equal(FR.Forest.stored(stored).predict(X), FR.predict_forest(forest, X))


def test_equal_labels_make_a_single_leaf():
    X = np.arange(12.0).reshape(6, 2)
    y = np.array([5.0, 5.0, 5.0, 5.0, 5.0, 9.0])
    counts = np.array([[2, 1, 1, 1, 1, 0], [1, 1, 1, 1, 1, 1.0]])
    leaf, tree = FR.grow_trees(X, y, counts)
    assert leaf["feature"].tolist() == [-1] and leaf["value"].tolist() == [5.0]
    assert tree["feature"].tolist() == [0, -1, -1] and tree["value"][1:].tolist() == [5.0, 9.0]


def test_fits_spread_over_tasks_after_a_split_by_station(spark):
    # As many partitions as on a cluster, so that the split deals rows as the fit would.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 12).cast("int"))
    rows = spark.range(40 * 12).select(
        F.concat(F.lit("st-"), F.floor(F.col("id") / 12)).alias("station_id"), F.lit("c").alias("city"), day.alias("date"), F.col("id").cast("double").alias("x"), F.sqrt("id").alias("pm2_5")
    )
    trees = FR.fit_grouped(chronological_split(rows).where("is_train"), ["x"], "pm2_5", trees=2)
    tasks = trees.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("station_id").alias("stations")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(t.stations for t in tasks) == 40
    assert len(tasks) > 8


def test_tasks_stay_as_small_on_a_larger_network(spark):
    n = 2_000
    rows = spark.range(n).select(F.concat(F.lit("st-"), "id").alias("station_id"), F.col("id").cast("double").alias("x"))
    leaf = {"tree": "0", "feature": "array(-1)", "threshold": "array(0D)", "left": "array(-1)", "value": "array(x)", "features": "array('x')"}
    trees = rows.select("station_id", *(F.expr(e).alias(c) for c, e in leaf.items()))
    scored = FR.score_grouped(rows, trees, trees.select("station_id", "features"), ["station_id", "x"])
    task = F.spark_partition_id().alias("task")
    sizes = [r["count"] for r in scored.where("pm2_5_pred = x").groupBy(task).count().collect()]
    assert sum(sizes) == n
    assert max(sizes) < 2 * FR.FORESTS_PER_TASK
    assert FR.group_partitions(rows, 100 * n) > 50 * FR.group_partitions(rows, n)
