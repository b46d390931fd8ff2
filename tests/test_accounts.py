"""Every record accounted for, repaired rejects, e-mail periods and the ingest command. All bodies here are made up."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from helpers import duck, rows_of, sql_rows
from sitestream import ingest_command
from sitestream.operators import email_history, related
from sitestream.operators.ingest import land_topic, rejected_records
from sitestream.operators.repair import repaired_records
from sitestream.plans import landed as landed_plans
from sitestream.plans import streams
from sitestream.schema import LANDED_SCHEMA, TOPIC_SCHEMA
from sitestream.sinks.parquet import TASKS_PER_DATE
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import read_topic, stream_topic
from sitestream.streaming.in_step import TablesInStep
from sitestream.streaming.outcomes import OutcomeBatches, outcome_stream
from sitestream.streaming.pipeline import await_queries
from sitestream.streaming.progress import BatchLog


def topic_of(spark, bodies, first=0):
    rows = [(None, b.encode(), "t", 0, first + i, dt.datetime(2026, 3, 1), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


GOOD = '{"event_id": "1", "timestamp": "2026-03-01T10:00:00"}'


def test_repairs_only_what_is_certain(spark):
    ten = dt.datetime(2026, 3, 1, 10)
    cases = [
        (GOOD, None),  # lands anyway
        ("﻿" + GOOD, ten),
        (f" [{GOOD}] \n", ten),
        (f"﻿[{GOOD}]", ten),
        (f"[{GOOD},{GOOD}]", None),
        (f"[{GOOD},]", None),
        (f"[{GOOD}] junk", None),
        (f"[[{GOOD}]]", None),
        ('{"Timestamp": "2026-03-01 10:00"}', ten),
        ('{"timestamp": null, "TIMESTAMP": 1772359200}', ten),
        ('{"Timestamp": "2026-03-01 10:00", "TIMESTAMP": "2026-03-01 10:00"}', None),
        ('{"timestamp": "", "Timestamp": "2026-03-01 10:00"}', None),
        ('{"timestamp": "1772359200"}', ten),
        ('{"timestamp": "17723592000"}', None),
        ('{"timestamp": "2026/03/01 10:00:00"}', ten),
        ('{"timestamp": "2026/02/30"}', None),
        ('{"Timestamp": "2026-03-01 10:00"} junk', None),
        ("42", None),
        ("[]", None),
        ("", None),
    ]
    got = {r.offset: r.timestamp for r in repaired_records(rejected_records(topic_of(spark, [b for b, _ in cases]))).collect()}
    assert got == {i: t for i, (_, t) in enumerate(cases) if t}


def test_replayed_quarantine_equals_the_batch_form(spark, sf001):
    topic = read_topic(spark, os.path.join(sf001, "site_topic.parquet"))
    got = rows_of(streams.quarantine_replay(spark, sf001))
    assert got and got == rows_of(repaired_records(rejected_records(topic)))


def test_every_batch_is_accounted_for_across_restarts(spark, tmp_path):
    sink = OutcomeBatches(str(tmp_path / "out"))
    portions = [[GOOD, "junk", GOOD], [GOOD], ["", '{"timestamp": "2026-03-02"}']]
    for first, bodies in zip((0, 2, 3), portions):  # offset 2 arrives twice
        topic_of(spark, bodies, first).write.mode("append").parquet(str(tmp_path / "topic"))
        source = stream_topic(spark, str(tmp_path / "topic"))
        await_queries([outcome_stream(source, sink, str(tmp_path / "checkpoint")).start()])
    figures = sorted(tuple(r)[:-1] for r in sink.progress(spark).collect())
    assert figures == [(0, "2026-03-01", 3, 0, 1, 2), (1, None, 1, 1, 0, 0), (2, "2026-03-02", 2, 0, 1, 1)]
    assert [(r.offset, r.reason) for r in sink.rejected(spark).orderBy("offset").collect()] == [(1, "malformed"), (3, "empty_payload")]


@pytest.fixture
def many_tasks(spark):
    """Streams started now have three times as many tasks as may write a date."""
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * TASKS_PER_DATE))
    yield
    spark.conf.set("spark.sql.shuffle.partitions", kept)


def date_files(table) -> int:
    return len(list(table.rglob("date=2026-03-01/*.parquet")))


def test_typed_tables_get_few_files_a_date(spark, tmp_path, many_tasks):
    click = '{"timestamp": "2026-03-01T10:00:00", "event_id": "e%d", "event_type": "click"}'  # made up
    topic_of(spark, [click % i for i in range(300)]).write.parquet(str(tmp_path / "topic"))
    records = streams.typed_stream(stream_topic(spark, str(tmp_path / "topic")))
    sink = TablesInStep(str(tmp_path / "out"), streams.TYPED)
    await_queries([records.writeStream.foreachBatch(sink).option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()])
    assert sink.read(spark, records.schema)["user_click"].count() == 300
    assert 1 <= date_files(tmp_path / "out" / "user_click") <= TASKS_PER_DATE


def test_landed_and_mended_records_get_few_files_a_date(spark, tmp_path, many_tasks):
    mendable = '[{"timestamp": "2026-03-01T10:00:00"}]'  # made up: an array of one event
    topic_of(spark, [GOOD, mendable] * 150).write.parquet(str(tmp_path / "site_topic.parquet"))
    work, sink = streams._file_outcomes(spark, str(tmp_path), "few_files")
    assert sink.landed(spark).count() == 150 and 1 <= date_files(Path(work) / "ingest" / "landed") <= TASKS_PER_DATE
    mended = streams.quarantine_replay(spark, str(tmp_path))
    assert mended.count() == 150 and 1 <= len(mended.inputFiles()) <= TASKS_PER_DATE


def test_no_batch_gives_no_rows(spark, tmp_path):
    sink = OutcomeBatches(str(tmp_path / "none"))
    assert sink.progress(spark).count() == sink.rejected(spark).count() == sink.landed(spark).count() == 0


def test_a_log_keeps_more_batches_than_the_query(spark, tmp_path):
    for i in range(4):
        topic_of(spark, [GOOD] * (i + 1), 10 * i).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        with BatchLog(spark) as log:
            stream = stream_topic(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
            q = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
            await_queries([q])
            seen = [tuple(r)[1:] for r in log.rows_per_batch(q).orderBy("batch_id").collect()]
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert seen[:4] == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_debug_sinks_report_their_rows(spark, sf001, capsys):
    n = read_topic(spark, os.path.join(sf001, "site_topic.parquet")).count()
    assert streams.row_log_sink(spark, sf001).agg({"input_rows": "sum"}).first()[0] == n
    assert streams.console_preview(spark, sf001).agg({"input_rows": "sum"}).first()[0] == n
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_email_periods_split_by_a_late_sign_up(spark):
    def signups(*rows):
        empty = {f.name: None for f in LANDED_SCHEMA}
        table = [empty | {"signup_id": "s", "user_id": u, "email": e, "timestamp": dt.datetime(2026, 3, d, h), "date": f"2026-03-{d:02}"} for u, d, h, e in rows]
        return email_history.email_sightings(spark.createDataFrame([tuple(r[f.name] for f in LANDED_SCHEMA) for r in table], LANDED_SCHEMA))

    def periods(sightings):
        return sorted((r.user_id, r.valid_from.day, r.valid_from.hour, r.email, r.valid_to and r.valid_to.day) for r in email_history.email_periods(sightings).collect())

    old = signups(("u", 1, 1, "A@x"), ("u", 1, 5, "a@x "), ("u", 5, 1, "a@x"), ("u", 9, 1, "b@x"), ("u", 9, 1, "a@x"), ("v", 2, 1, " "), (None, 2, 1, "n@x"))
    assert periods(old) == [("u", 1, 1, "a@x", 9), ("u", 9, 1, "b@x", None)]
    late = signups(("u", 3, 1, "c@x"), ("u", 5, 1, "a@x"))
    merged = email_history.merge_sightings(old, late)
    want = [("u", 1, 1, "a@x", 3), ("u", 3, 1, "c@x", 5), ("u", 5, 1, "a@x", 9), ("u", 9, 1, "b@x", None)]
    assert periods(merged) == want == periods(email_history.merge_sightings(merged, late))


def test_related_products_do_not_depend_on_blocks(spark, sf001):
    want = sql_rows(duck(sf001), landed_plans.RELATED_PRODUCTS_SQL)
    table = read_landed(spark, os.path.join(sf001, "site_landed.parquet"))
    assert want == rows_of(related.related_products(table)) == rows_of(related.related_products(table, block=2))


def test_command_goes_on_from_its_checkpoint(spark, sf001, tmp_path):
    topic = read_topic(spark, os.path.join(sf001, "site_topic.parquet"))
    command = ["--broker", str(tmp_path), "--topic", "arrived", "--path", str(tmp_path / "landed"), "--checkpoint", str(tmp_path / "c"), "--table", "by_command"]
    counts = []
    for part in ("offset % 2 = 0", "offset % 2 = 1", None):
        if part:
            topic.where(part).write.mode("append").parquet(str(tmp_path / "arrived"))
        counts.append(spark.table(ingest_command.main(command)).count())
    assert 0 < counts[0] < counts[1] == counts[2] == land_topic(topic).count()
    with pytest.raises(SystemExit):
        ingest_command.arguments(["--topic", "t"])
