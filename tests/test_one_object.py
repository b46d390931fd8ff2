"""One rule says which bodies are a JSON object, wherever bodies are read."""

import datetime as dt

import pytest

from sitestream.operators import audit
from sitestream.operators.ingest import land_topic, rejected_records
from sitestream.schema import TOPIC_SCHEMA

EVENT = '{"event_id":"7","timestamp":"2026-03-01T10:00:00","conversion_value":"x","actions":["click"],"app_ver":"1"}'

# Made-up bodies around one valid event: whether each is one JSON object.
BODIES = [
    (EVENT, True),
    (f"  {EVENT}\r\n", True),
    (EVENT.replace('"', "'"), True),
    (EVENT.replace("click", "],0]"), True),
    (EVENT.replace("click", "}],[0"), True),
    (f"{EVENT},0]", False),
    (f"{EVENT},0] {{}}", False),
    (f"{EVENT}],[0", False),
    (f"{EVENT}]", False),
    (f"{EVENT} junk", False),
    (f"{EVENT},", False),
    (f"{EVENT}{EVENT}", False),
    (f"{EVENT},{EVENT}", False),
    (f"[{EVENT}]", False),
    (EVENT[:-1], False),
    ("", False),
    ("42", False),
]


@pytest.fixture(scope="module")
def topic(spark):
    at = dt.datetime(2026, 3, 1, 10)
    rows = [(None, body.encode(), "t", 0, i, at, 0) for i, (body, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_only_whole_objects_land(topic):
    whole = [i for i, (_, one) in enumerate(BODIES) if one]
    assert {r.offset for r in rejected_records(topic).collect()} == set(range(len(BODIES))) - set(whole)
    assert land_topic(topic).count() == len(whole)


def test_audits_read_the_same_bodies(topic):
    whole = sum(one for _, one in BODIES)
    assert {r.key_name: r.records for r in audit.schema_drift_keys(topic).collect()} == {"app_ver": whole}
    assert {r.field: r.records for r in audit.field_type_violations(topic).collect()} == {"conversion_value": whole}
