"""The quality model: held-out accuracy, its tables, and odd rows."""

from __future__ import annotations

import numpy as np

from sensorcast.llm.quality import FEATURES, document_quality, fit, good_documents, text_features
from sensorcast.session import read_table


def test_held_out_accuracy(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = read_table(spark, source, "labels").where("quality is not null")
    rows = document_quality(spark, source).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (rows.loc[rows.quality == q, "score"].to_numpy() for q in (1, 0))
    assert len(good) > 500 and len(bad) > 50
    assert (bad[:, None] < good[None, :]).mean() > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_interaction_is_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_few_or_equal_labels():
    none = np.zeros((0, len(FEATURES)))
    one = np.zeros((1, len(FEATURES)))
    assert fit(none, np.zeros(0)).score(one)[0] == 0.5
    assert fit(np.zeros((9, len(FEATURES))), np.ones(9)).score(one)[0] > 0.9


def test_odd_texts_have_features():
    for text in (None, b"", b" \n ", b"\x00", "é🙂".encode(), b"a" * 100_000):
        values = text_features(text)
        assert len(values) == len(FEATURES) and np.isfinite(values).all()


def test_rows_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "text", "c")], "doc_id long, text string, _score string")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, quality int")
    out = good_documents(docs, labels)
    assert out.columns == docs.columns and out.count() == 3
    assert good_documents(docs.limit(0), labels.limit(0)).count() == 0
