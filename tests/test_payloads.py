"""Payload decoders against their reference SQL over the landed tables."""

from __future__ import annotations

import os

import pytest

from sensorcast.sources import payloads as P
from tests.compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "decoder, sql",
    [
        (P.first_valid_payload, P.FIRST_VALID_PAYLOAD_SQL),
        (P.payload_rejects, P.PAYLOAD_REJECTS_SQL),
        (P.decode_hourly, P.DECODE_HOURLY_SQL),
        (P.hourly_join, P.HOURLY_JOIN_SQL),
        (P.decode_current_reading, P.DECODE_CURRENT_READING_SQL),
        (P.decode_daily_weather, P.DECODE_DAILY_WEATHER_SQL),
    ],
)
def test_decoders_match_sql(spark, source, decoder, sql):
    assert_same(decoder(spark, source), duck(source), sql)
