"""Ride messages on a topic: decoding, quarantine reasons and retries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.operators import cells
from eventflow.sources.topics import decode_ride_messages, ride_message_quarantine, ride_messages

# A made-up ride message; the tests corrupt copies of it on purpose.
LINE = "6000000008,START,2026-03-02 00:01:06,2026-03-02 00:33:53,-73.88406,40.74305,-73.8101,40.67488,1"


def records(spark, values):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (None, v.encode("utf-8") if isinstance(v, str) else v, "cleansedRides", i % 2, i, t, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_decoding_and_quarantine(spark):
    values = [LINE, None, "", b"\xc3\x28" + LINE.encode(), LINE.replace("START", "start"), "healthcheck", LINE]
    recs = records(spark, values)
    decoded = decode_ride_messages(recs).orderBy("offset").collect()
    assert [r["offset"] for r in decoded] == [0, 6]  # the retry appears again at its own offset
    assert decoded[0]["event_time"] == decoded[0]["start_time"]
    reasons = {r["offset"]: r["reason"] for r in ride_message_quarantine(recs).collect()}
    assert reasons == {1: "null", 2: "field_count", 3: "utf8", 4: "event_type", 5: "field_count"}


def test_published_lines_decode_back(spark):
    recs = records(spark, [LINE, LINE.replace("START", "END")])
    events = decode_ride_messages(recs)
    messages = ride_messages(events)
    assert {r["topic"] for r in messages.collect()} == {"cleansedRides"}
    again = decode_ride_messages(records(spark, [r["value"] for r in messages.collect()]))
    cols = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"]
    assert sorted(again.select(*cols).collect()) == sorted(events.select(*cols).collect())


def test_pickup_placement_counts_ends_at_the_start_point(spark):
    recs = records(spark, [LINE.replace("6000000008", str(i)) for i in range(20)] + [
        LINE.replace("START", "END").replace("6000000008", str(100 + i)) for i in range(20)
    ])
    placed = cells.assign_cells(decode_ride_messages(recs))
    by_pickup = placed.withColumn("cell", cells.cell_for("pickup"))
    by_event = placed.withColumn("cell", cells.cell_for("event"))
    assert by_pickup.select("cell").distinct().count() == 1
    assert by_event.select("cell").distinct().count() == 2
    popular = cells.keep_popular(cells.sliding_counts(by_pickup, ["cell", "is_start"]))
    assert popular.groupBy("is_start").agg(F.count(F.lit(1))).count() == 2


def test_publish_then_consume_counts_the_cleansed_rides(spark, scratch):
    from eventflow.operators import cleansing
    from eventflow.plans import rides
    from eventflow.sources.topics import Transport, publish, read_topic
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    cleansed = rides.ride_cleansing(spark, folder)
    topic = Transport("parquet", path=f"{scratch}/cleansedRides")
    publish(ride_messages(cleansed), topic)
    consumed = decode_ride_messages(read_topic(spark, topic))
    assert consumed.count() == cleansed.count()

    def popular(events, threshold):
        placed = cells.assign_cells(events).withColumn("cell", cells.cell_for("pickup"))
        return cells.keep_popular(cells.sliding_counts(placed, ["cell", "is_start"]), threshold)

    got = popular(consumed, 10).collect()
    expected = popular(cleansing.cleanse_rides(cleansed), 10).collect()
    assert len(got) > 0 and sorted(got) == sorted(expected)


def test_a_topic_in_files_goes_on_without_gaps(spark, scratch):
    from eventflow.sources.topics import Transport, publish, read_topic

    topic = Transport("parquet", path=f"{scratch}/topic")
    for first, n, tasks in ((0, 10, 3), (10, 0, 1), (10, 5, 2)):
        values = spark.range(first, first + n, numPartitions=tasks)
        publish(values.select(F.lit("numbers").alias("topic"), F.col("id").cast("string").alias("value")), topic)
    rows = read_topic(spark, topic).select("partition", "offset", F.col("value").cast("string")).collect()
    assert sorted(r["offset"] for r in rows) == list(range(15)) and {r["partition"] for r in rows} == {0}
    assert all(r["value"] == str(r["offset"]) for r in rows)
