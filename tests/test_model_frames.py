"""Fit-independent parts of the model jobs against their reference SQL."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from sensorcast.plans import feature_view, models
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_root):
    folder = tempfile.mkdtemp(prefix="sensorcast-src-")
    for name in os.listdir(os.path.join(data_root, request.param)):
        shutil.copy(os.path.join(data_root, request.param, name), folder)
    return folder


@pytest.mark.parametrize(
    "job, sql",
    [
        (models.scoring_window, models.SCORING_WINDOW_SQL),
        (models.truth_window, models.TRUTH_WINDOW_SQL),
        (models.empty_station_report, models.EMPTY_STATION_REPORT_SQL),
        (models.stations_with_model, models.STATIONS_WITH_MODEL_SQL),
        (models.fit_station_forests, models.FIT_STATION_FORESTS_SQL),
        (models.reconcile_features, models.RECONCILE_FEATURES_SQL),
        (feature_view.feature_view_rows, feature_view.FEATURE_VIEW_ROWS_SQL),
    ],
)
def test_model_frames_match_sql(spark, source, job, sql):
    assert_same(job(spark, source), duck(source), sql)


def test_feature_view_is_registered_with_its_label(spark, source):
    name = feature_view.feature_view(spark, source)
    assert name == "air_quality_fv_multi_v1"
    assert "pm2_5" in spark.table(name).columns
    assert "batch_id" not in spark.table(name).columns
