"""Relational building blocks: salted joins, latest-row resolution, CSV splitting and parsing."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorcast.functions.scalars import csv_fields, parse_decimal, parse_sensor_day, station_today
from sensorcast.operators.joins import hot_key_join, join_labels_features
from sensorcast.operators.latest import latest_per_key


def test_salted_join_equals_plain_join(spark):
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}", i * 1.0) for i in range(300)], "line_id long, path string, v double"
    )
    dims = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("none", 4)], "path string, w int")
    for how in ("inner", "left"):
        plain = facts.join(dims, "path", how)
        salted = hot_key_join(facts, dims, ["path"], salt_by="line_id", how=how, salts=20)
        assert sorted(plain.collect()) == sorted(salted.select(*plain.columns).collect())
    fan = (
        hot_key_join(facts, dims, ["path"], salt_by="line_id", salts=20)
        .where(F.col("path") == "hot")
        .count()
    )
    assert fan == 200


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=3),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, seed=st.integers(min_value=0, max_value=1000))
def test_latest_row_ignores_input_order_and_partitioning(spark, rows, seed):
    # Each (key, stamp, batch) row carries a value fixed by its position in the order key,
    # so equal order keys are copies, as in the stored tables.
    data = [(k, w, b, float(w * 10 + b)) for k, w, b in rows]
    df = spark.createDataFrame(data, "key string, w int, b int, v double")
    want = {}
    for k, w, b, v in data:
        if k not in want or (w, b) > want[k][:2]:
            want[k] = (w, b, v)
    shuffled = df.repartition(3).orderBy(F.rand(seed))
    got = {r.key: (r.w, r.b, r.v) for r in latest_per_key(shuffled, ["key"], ["w", "b"], ["v"]).collect()}
    assert got == want


def test_label_feature_join_keys_and_suffix(spark):
    labels = spark.createDataFrame([("s", dt.date(2026, 1, 1), 1.0, 9.0)], "station_id string, date date, pm2_5 double, x double")
    features = spark.createDataFrame(
        [("C", "s", dt.date(2026, 1, 1), 2.0, 8.0)], "city string, station_id string, date date, f double, x double"
    )
    out = join_labels_features(labels, features).collect()[0]
    assert (out.x, out.x_wx, out.f) == (9.0, 8.0, 2.0)
    try:
        join_labels_features(labels.drop("date"), features)
    except ValueError:
        pass
    else:
        raise AssertionError("a join without date must fail")


def test_csv_fields_and_parsers(spark):
    rows = [
        ('"Ridge Rd, Norvale",10.0,2026-02-11,17',),
        (",38",),
        ('x,"a""b",',),
        ("",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r.f for r in df.select(csv_fields(F.col("t")).alias("f")).collect()]
    assert got == [["Ridge Rd, Norvale", "10.0", "2026-02-11", "17"], ["", "38"], ["x", 'a"b', ""], [""]]

    times = ["2026-01-03 04:00:00", "2026/1/3 4:00", "2026-01-03T04:00:00+08:00", "2026-01-03T04:00", "2026-01-03",
             "2026-02-30 10:00:00", "junk", "", "31/31/2026", "2026-1-3"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    days = [r.d for r in df.select(parse_sensor_day(F.col("t")).alias("d")).collect()]
    jan3 = dt.date(2026, 1, 3)
    assert days == [jan3, jan3, jan3, jan3, jan3, None, None, None, None, None]

    values = ["47.0", " 12 ", "-", "NaN", "n/a", "12d", "", "-2", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = [r.x for r in df.select(parse_decimal(F.col("v")).alias("x")).collect()]
    assert parsed == [47.0, 12.0, None, None, None, None, None, -2.0, 0.5]


def test_station_today_uses_the_station_zone(spark):
    now = dt.datetime(2026, 4, 30, 20, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("Asia/Kolkata",), ("America/Sao_Paulo",), ("Pacific/Auckland",)], "z string")
    got = [r.d for r in df.select(station_today(now, F.col("z")).alias("d")).collect()]
    assert got == [dt.date(2026, 5, 1), dt.date(2026, 4, 30), dt.date(2026, 5, 1)]


def test_utc_naive_keeps_the_instant_in_any_session_zone(spark):
    from sensorcast.functions.scalars import utc_naive

    stamp = dt.datetime(2025, 10, 31, 17, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(stamp,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Hong_Kong", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(utc_naive(F.col("ts")).alias("t")).collect()[0].t
            assert got == dt.datetime(2025, 10, 31, 17, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _python_day(text):
    """The sensor time rule written plainly: a real date as yyyy-MM-dd or yyyy/M/d, then an optional time and offset."""
    import re

    t = text.strip(" ")
    m = re.fullmatch(
        r"([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|/([0-9]{1,2})/([0-9]{1,2}))"
        r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?",
        t,
    )
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or m.group(4)), int(m.group(3) or m.group(5))
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


time_texts = st.builds(
    lambda y, mo, d, sep, clock, zone: f"{y:04d}{sep[0]}{mo if sep == '/' else f'{mo:02d}'}{sep[0]}"
    f"{d if sep == '/' else f'{d:02d}'}{clock}{zone}",
    st.integers(min_value=1990, max_value=2030),
    st.integers(min_value=0, max_value=13),
    st.integers(min_value=0, max_value=32),
    st.sampled_from(["-", "/"]),
    st.sampled_from(["", " 04:00:00", "T04:00", " 4:00", "T23:59:59.5"]),
    st.sampled_from(["", "+08:00", "Z", "-0300"]),
) | st.text(alphabet="0123456789-/: T+", max_size=22)


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(time_texts, min_size=1, max_size=30))
def test_sensor_day_matches_the_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_sensor_day(F.col("t")).alias("d")).collect()]
    assert got == [_python_day(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.text(alphabet="0123456789.-+ eNaIf", max_size=8), min_size=1, max_size=30))
def test_decimal_parse_matches_the_plain_rule(spark, texts):
    import re

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_decimal(F.col("t")).alias("x")).collect()]
    want = [float(t.strip(" ")) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t.strip(" ")) else None for t in texts]
    assert got == want


plain_field = st.text(alphabet="ab 1.-", max_size=5)
quoted_field = st.text(alphabet='ab ,"1', max_size=6).map(lambda v: '"' + v.replace('"', '""') + '"')
csv_lines = st.lists(plain_field | quoted_field, min_size=1, max_size=6).map(",".join)


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(csv_lines, min_size=1, max_size=20))
def test_csv_fields_match_the_csv_module(spark, lines):
    import csv

    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r.f for r in df.select(csv_fields(F.col("t")).alias("f")).collect()]
    want = [next(csv.reader([t])) if t else [""] for t in lines]
    assert got == want
