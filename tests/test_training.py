"""Training frames against their reference SQL over the landed tables."""

from __future__ import annotations

import os

import pytest

from sensorcast.plans import training
from sensorcast.sources import stores
from tests.compare import assert_same, duck

SCALES = ["sf0.001", "sf0.01"]


@pytest.fixture(params=SCALES + ["odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param) if request.param != "odd" else os.path.join(data_root, "odd")
    return path


def test_current_rows_match_sql(spark, source):
    con = duck(source)
    assert_same(stores.current_feature_rows(spark, source), con, stores.CURRENT_FEATURE_ROWS_SQL)
    assert_same(stores.current_label_rows(spark, source), con, stores.CURRENT_LABEL_ROWS_SQL)


@pytest.mark.parametrize(
    "job, sql",
    [
        (training.training_set, training.TRAINING_SET_SQL),
        (training.lag_features, training.LAG_FEATURES_SQL),
        (training.training_eligibility, training.TRAINING_ELIGIBILITY_SQL),
        (training.last_n_dates, training.LAST_N_DATES_SQL),
        (training.store_coverage, training.STORE_COVERAGE_SQL),
        (training.date_spine, training.DATE_SPINE_SQL),
    ],
)
def test_training_frames_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


def test_numeric_features_follow_the_schema(spark):
    from sensorcast.schemas import FEATURES

    df = spark.createDataFrame(
        [("C", "s", None, 1.0, True, 2, 3.0)],
        "city string, station_id string, date date, pm2_5 double, flag boolean, n int, x double",
    )
    assert training.numeric_features(df) == ["n", "x"]
    frame = training.complete_frame(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert training.numeric_features(frame) == FEATURES
