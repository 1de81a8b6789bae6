"""Waves, window sums, point decoding, the series store and word splitting."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventflow.operators import series, signals, words
from eventflow.sources.timeseries import line_protocol, read_points, write_points
from eventflow.sources.topics import decode_point_messages

UTC = dt.timezone.utc


def test_sawtooth_and_sums(spark):
    points = signals.sawtooth_series(spark, 1000, 110)
    values = [r["value"] for r in points.orderBy("ts").limit(3).collect()]
    assert values == [0.0, 0.025, 0.05]
    sums = {
        (r["key"], int(r["ts"].timestamp() * 1000)): r["value"]
        for r in signals.window_sums(signals.sawtooth_and_sine(points)).collect()
    }
    assert sums[("sawtooth", 1000)] == pytest.approx(10.875)
    assert sums[("sawtooth", 4000)] == pytest.approx(19.5)
    assert sums[("sinewave", 1000)] == pytest.approx(6.853102, abs=1e-6)
    assert abs(sums[("sinewave", 4000)]) < 1e-12


def test_one_pass_wave_equals_the_union(spark):
    points = signals.sawtooth_series(spark, 0, 100)
    union = signals.union_series(
        signals.tag_series(points, "sawtooth"), signals.tag_series(signals.to_sine(points), "sinewave")
    )
    assert sorted(union.collect()) == sorted(signals.sawtooth_and_sine(points).collect())


def records(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, "t", 0, i, dt.datetime(2026, 3, 2, tzinfo=UTC), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_point_decoding(spark):
    # Made-up payloads, most of them malformed on purpose.
    values = ["(1100,0.025)", "(1200,NaN)", "", None, "(abc,0.5)", "1100,0.5", "(1300,)", b"\xff(1,2)", "x1400,0.5)"]
    got = decode_point_messages(records(spark, values)).orderBy("offset").collect()
    assert [r["offset"] for r in got] == [0, 1, 8]
    assert int(got[0]["ts"].timestamp() * 1000) == 1100 and got[0]["value"] == 0.025
    assert math.isnan(got[1]["value"])


def test_disorder_audit_uses_earlier_offsets_only(spark):
    values = ["(1000,0.1)", "(1200,0.1)", "(1100,0.1)", "(1200,0.1)", "(900,0.1)"]
    pts = decode_point_messages(records(spark, values))
    for block in (1, 2, 1 << 20):
        got = {(r["offset"], r["behind_ms"]) for r in signals.disorder_audit(pts, block_rows=block).collect()}
        assert got == {(2, 100), (4, 300)}


def writes(spark, rows):
    return spark.createDataFrame(
        [(m, k, dt.datetime.fromtimestamp(t, UTC), v, dt.datetime.fromtimestamp(w, UTC)) for m, k, t, v, w in rows],
        "measurement string, key string, ts timestamp, value double, written_at timestamp",
    )


LOG = [
    ("sensors", "a", 0, 1.0, 10),
    ("sensors", "a", 0, 2.0, 20),   # later write wins
    ("sensors", "a", 0, None, 30),  # a write without a value stores nothing
    ("sensors", "a", 1, 5.0, 10),
    ("sensors", "a", 1, 7.0, 10),   # tie on written_at: larger value
    ("sensors", "a", 1, 7.0, 10),   # exact duplicate
    ("Sensors", "a", 0, 9.0, 10),   # another measurement
]


def test_current_points_and_audit(spark):
    cur = {(r["measurement"], int(r["ts"].timestamp())): r["value"] for r in series.current_points(writes(spark, LOG)).collect()}
    assert cur == {("sensors", 0): 2.0, ("sensors", 1): 7.0, ("Sensors", 0): 9.0}
    audit = {int(r["ts"].timestamp()): (r["writes"], r["distinct_values"]) for r in series.overwrite_audit(writes(spark, LOG)).collect()}
    assert audit == {0: (2, 2), 1: (3, 2)}


def test_store_replaces_points_and_replays_change_nothing(spark, scratch):
    store = f"{scratch}/store"
    first = writes(spark, LOG[:2])
    write_points(first, None, store, 0)
    write_points(writes(spark, LOG[3:6]), None, store, 1)
    write_points(writes(spark, LOG[3:6]), None, store, 1)  # the same batch again
    write_points(writes(spark, [("sensors", "a", 0, 4.0, 25)]), None, store, 2)
    got = {int(r["ts"].timestamp()): r["value"] for r in read_points(spark, store).collect()}
    assert got == {0: 4.0, 1: 7.0}


def test_downsample_means(spark):
    pts = spark.createDataFrame(
        [("s", "k", dt.datetime.fromtimestamp(t, UTC), v) for t, v in ((0, 1.0), (0.5, 3.0), (2, 5.0))],
        "measurement string, key string, ts timestamp, value double",
    )
    start = dt.datetime.fromtimestamp(0, UTC)
    end = dt.datetime.fromtimestamp(2.999, UTC)
    got = series.downsample_mean(pts, "s", "k", 1, start, end).orderBy("bucket_start").collect()
    assert [r["mean"] for r in got] == [2.0, None, 5.0]


def test_line_protocol_escapes_names(spark):
    pts = spark.createDataFrame(
        [("my sensors", "a,b=c", dt.datetime.fromtimestamp(1.1, UTC), 0.025)],
        "measurement string, key string, ts timestamp, value double",
    )
    assert line_protocol(pts).first()["line"] == "my\\ sensors,key=a\\,b\\=c value=0.025 1100"


def test_tokens(spark):
    lines = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, tzinfo=UTC), "To be, or NOT to_be: café 42!"), (dt.datetime(2026, 1, 1, tzinfo=UTC), "İstanbul Kelvin"), (dt.datetime(2026, 1, 1, tzinfo=UTC), "   ")],
        "arrival_time timestamp, value string",
    )
    assert [r["word"] for r in words.line_tokens(lines).collect()] == [
        "to", "be", "or", "not", "to_be", "caf", "42", "i", "stanbul", "kelvin"
    ]


def test_word_totals_count_lines_once(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    lines = spark.createDataFrame([(t, "a a b"), (t, "a"), (t, "a a b")], "arrival_time timestamp, value string")
    got = {r["word"]: (r["cnt"], r["lines"]) for r in words.word_totals(lines).collect()}
    assert got == {"a": (5, 3), "b": (2, 2)}


def test_wave_job_stores_both_measurements(spark, scratch):
    from eventflow.plans.signals import store_wave_sums, wave_points, wave_sums
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    store_wave_sums(spark, folder, f"{scratch}/store")
    stored = read_points(spark, f"{scratch}/store")
    raw = stored.filter(F.col("measurement") == "sensors").select("key", "ts", "value")
    summed = stored.filter(F.col("measurement") == "sensors-summed").select("key", "ts", "value")
    assert sorted(raw.collect()) == sorted(wave_points(spark, folder).collect())
    assert sorted(summed.collect()) == sorted(wave_sums(spark, folder).collect())


def test_dashboard_panels(spark):
    base = 1_000_000  # seconds; the newest sensors point is at base + 20
    log = [
        ("sensors", "a", base + 0, 1.0, base + 100),     # before the 10 s range of panel 1
        ("sensors", "a", base + 11, 2.0, base + 100),
        ("sensors", "a", base + 12, 4.0, base + 100),
        ("sensors", "a", base + 20, 6.0, base + 100),
        ("sensors", "b", base + 19, 8.0, base + 100),
        ("sensors", "a", base + 12, None, base + 200),  # a write without a value changes nothing
    ]
    panels = spark.createDataFrame(
        [(1, "a means", "sensors", "a", "mean", 5, 10), (2, "all raw", "sensors", None, "raw", None, 1),
         (3, "nothing", "other", None, "mean", 5, 10)],
        "panel_id int, title string, measurement string, tag_key string, agg string, interval_s int, lookback_s int",
    )
    got = {
        (r["panel_id"], r["series_key"], int(r["bucket_start"].timestamp())): r["value"]
        for r in series.dashboard_data(writes(spark, log), panels).collect()
    }
    # Panel 1: range [base+10, base+20] for key a; buckets of 5 s from base+10.
    assert got[(1, "a", base + 10)] == 3.0
    assert got[(1, "a", base + 15)] is None
    assert got[(1, "a", base + 20)] == 6.0
    # Panel 2: the newest point over all keys is base+20; the range reaches
    # one second back, both ends included.
    assert {k: v for k, v in got.items() if k[0] == 2} == {(2, "a", base + 20): 6.0, (2, "b", base + 19): 8.0}
    # Panel 3 has no points and gives no rows.
    assert not [k for k in got if k[0] == 3]
    assert len([k for k in got if k[0] == 1]) == 3


def test_line_protocol_round_trips_the_stored_points(spark):
    from eventflow.plans import series as series_jobs
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    folder = data_dir("odd")
    lines = series_jobs.series_line_protocol(spark, folder)
    pattern = r"^((?:[^,\\ ]|\\.)+),key=((?:[^,= \\]|\\.)+) value=(\S+) (-?[0-9]+)$"
    parsed = lines.select(
        F.regexp_replace(F.regexp_extract("line", pattern, 1), r"\\(.)", "$1").alias("measurement"),
        F.regexp_replace(F.regexp_extract("line", pattern, 2), r"\\(.)", "$1").alias("key"),
        F.timestamp_millis(F.regexp_extract("line", pattern, 4).cast("long")).alias("ts"),
        F.regexp_extract("line", pattern, 3).cast("double").alias("value"),
    )
    stored = series_jobs.series_current(spark, folder).filter(~F.isnan("value")).select("measurement", "key", "ts", "value")
    assert_same_rows([tuple(r) for r in parsed.collect()], [tuple(r) for r in stored.collect()], rel=0, abs_=0)


def test_generated_wave_stream_stores_the_closed_batch_sums(spark):
    from eventflow.plans import signals as signal_jobs
    from eventflow.plans import streams
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    got = streams.wave_sums_stream(spark, folder)
    latest = signal_jobs.sawtooth_series(spark, folder).agg(F.max("ts")).first()[0]
    window_end = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(4_000_000)) + 4_000_000)
    expected = signal_jobs.wave_sums(spark, folder).filter(window_end <= F.lit(latest))
    assert got.count() > 0
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], rel=1e-9, abs_=1e-9)


def test_word_windows_are_half_open(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    lines = spark.createDataFrame(
        [(base, "Word"), (base + dt.timedelta(seconds=9.999), "word WORD"), (base + dt.timedelta(seconds=10), "word")],
        "arrival_time timestamp, value string",
    )
    got = {(r["word"], int(r["window_end"].timestamp() - base.timestamp())): r["cnt"]
           for r in words.count_words(words.line_tokens(lines)).collect()}
    assert got == {("word", 10): 3, ("word", 20): 1}


def test_window_completeness_counts_gaps_and_repeats(spark):
    # Made-up points: one producer, a 100 ms slot missing and one point sent twice.
    values = [f"({ms},0.5)" for ms in range(0, 4000, 100) if ms != 300] + ["(500,0.5)"]
    pts = decode_point_messages(records(spark, values))
    row = signals.window_completeness(pts).first()
    assert (row["points"], row["distinct_ts"], row["missing"], row["repeats"]) == (40, 39, 1, 1)
