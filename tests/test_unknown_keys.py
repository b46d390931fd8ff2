import datetime as dt
import json
import os

from helpers import rows_of
from parse_rules import FIELDS, decode, load_object
from sitestream.operators.ingest import land_topic
from sitestream.operators.unknown_keys import land_with_unknown_keys, unknown_values
from sitestream.plans import streams
from sitestream.schema import LANDED_COLUMNS, RECORD_KEY, TOPIC_SCHEMA
from sitestream.sources.topic import read_topic


def leaves(value, path=()):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from leaves(inner, (*path, key))
    elif value is not None:
        yield ".".join(path), value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def unknown(body):
    return dict(leaves({k: v for k, v in load_object(body).items() if k not in FIELDS}))


def test_equals_reading_each_body(spark, sf001):
    topic = read_topic(spark, os.path.join(sf001, "site_topic.parquet")).dropDuplicates(RECORD_KEY)
    landed = land_with_unknown_keys(topic)
    assert rows_of(landed.select(*LANDED_COLUMNS)) == rows_of(land_topic(topic))
    dated = {tuple(r[:3]): r.date for r in landed.select(*RECORD_KEY, "date").collect()}
    want = {(*key, dated[key], *found) for r in topic.collect() if (key := (r.topic, r.partition, r.offset)) in dated for found in unknown(decode(r.value).lstrip("﻿")).items()}
    got = [tuple(r) for r in streams.keep_unknown_keys(spark, sf001).collect()]
    assert set(got) == want and len(got) == len(want) > 50


def test_values_of_all_kinds(spark):
    more = '"a":{"b":{"c":[1, {"d": 2}],"e":null,"f":{}},"g":true},"h":"","i":1.5,"j":"{\\"k\\":1}","Email":"x"'
    bodies = [f'{{"event_id":"1","timestamp":"2026-03-01",{more}}}', '{"event_id":"1","timestamp":"2026-03-01"}', "{'timestamp':'2026-03-01','new':'x'}"]
    rows = spark.createDataFrame([(None, b.encode(), "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, b in enumerate(bodies)], TOPIC_SCHEMA)
    landed = land_with_unknown_keys(rows)
    assert landed.count() == 3
    found = {(r.offset, r.path): r.value for r in unknown_values(landed).collect()}
    assert found == {(0, "a.b.c"): '[1,{"d":2}]', (0, "a.g"): "true", (0, "h"): "", (0, "i"): "1.5", (0, "j"): '{"k":1}', (0, "Email"): "x", (2, "new"): "x"}
