"""Sources and sinks: text lines, console output and streaming topic publishing."""

from __future__ import annotations

import os

from eventflow.plans import rides
from eventflow.sources.sinks import print_results
from eventflow.sources.text import read_lines
from eventflow.sources.topics import Transport, decode_ride_messages, read_topic, ride_messages
from eventflow.streaming.common import Run, file_stream, finish
from eventflow.streaming.topics import publish_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_text_lines_get_an_arrival_time(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8") as out:
        out.write("to be or\nnot to be\n")
    batch = read_lines(spark, Transport("text", path=f"{scratch}/in"), streaming=False)
    assert batch.columns == ["arrival_time", "value"]
    assert sorted(r["value"] for r in batch.collect()) == ["not to be", "to be or"]
    stream = read_lines(spark, Transport("text", path=f"{scratch}/in"), streaming=True)
    assert stream.isStreaming and stream.columns == ["arrival_time", "value"]


def test_print_results_shows_a_batch(spark, capsys):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    assert print_results(df) is None
    assert "|1  |a  |" in capsys.readouterr().out


def test_publish_stream_records_a_topic_that_reads_back(spark, scratch):
    from eventflow.plans.streams import RIDE_EVENT_SCHEMA

    folder = data_dir("sf0.001")
    rides.ride_cleansing(spark, folder).write.parquet(f"{scratch}/cleansed")
    run = Run(until_caught_up=True)
    events = file_stream(spark, f"{scratch}/cleansed", RIDE_EVENT_SCHEMA, run)
    topic = Transport("parquet", path=f"{scratch}/topic")
    finish(publish_stream(ride_messages(events), topic, f"{scratch}/ck", run), run)
    consumed = decode_ride_messages(read_topic(spark, topic))
    cols = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
    assert_same_rows(
        [tuple(r) for r in consumed.select(*cols).collect()],
        [tuple(r) for r in rides.ride_cleansing(spark, folder).select(*cols).collect()],
        rel=0,
        abs_=0,
    )


def test_command_line_writes_a_job(spark, scratch):
    from eventflow.__main__ import main
    from eventflow.jobs import all_jobs

    assert "popular_places" in all_jobs() and "store_wave_sums" not in all_jobs()
    folder = data_dir("sf0.001")
    main(["popular_places", folder, f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(written.collect()) == sorted(rides.popular_places(spark, folder).collect())
