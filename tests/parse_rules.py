"""Plain-Python statement of the parsing, timing and rejection rules, for tests.

Used to check the Spark jobs record by record on small tables; it follows
the rules as written and shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = [
    "event_id", "user_id", "page_url", "timestamp", "event_type", "referrer", "interaction_id",
    "product_id", "interaction_type", "session_id", "conversion_id", "campaign_id", "conversion_value",
    "signup_id", "email", "signup_source", "start_time", "end_time", "duration", "pages_viewed", "actions",
]
NUMBER_FIELDS = {"conversion_value", "duration"}
KIND_FIELDS = [
    ("user_click", "event_id"), ("product_interaction", "interaction_id"),
    ("conversion_event", "conversion_id"), ("user_signup", "signup_id"), ("session_data", "session_id"),
]
TIME_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?"
)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def load_object(body: str):
    """The body as a dict if it is one JSON object (single quotes allowed), else None."""
    try:
        obj = json.loads(body)
    except ValueError:
        if '"' in body:
            return None
        try:
            obj = json.loads(body.replace("'", '"'))
        except ValueError:
            return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse(body: str | None):
    """(empty, malformed, fields) for one body, fields being a dict of the 21 values."""
    if body is None or body.strip(" \t\r\n") == "":
        return True, False, {f: None for f in FIELDS}
    obj = load_object(body)
    if obj is None:
        return False, True, {f: None for f in FIELDS}
    out, wrong = {}, False
    for f in FIELDS:
        v = obj.get(f)
        if f in NUMBER_FIELDS:
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                wrong, v = True, None
            out[f] = None if v is None else float(v)
        elif f == "actions":
            if v is not None and not isinstance(v, list):
                wrong, v = True, None
            out[f] = None if v is None else [as_text(x) for x in v]
        else:
            out[f] = as_text(v)
    return False, wrong, out


def event_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def kind(fields) -> str:
    for k, f in KIND_FIELDS:
        if fields.get(f) is not None:
            return k
    return "unknown"


def reason(empty, malformed, fields, t):
    if t is not None and not empty:
        return None
    if empty:
        return "empty_payload"
    if malformed:
        return "malformed"
    if fields["timestamp"] is None:
        return "missing_timestamp"
    if t is None:
        return "invalid_timestamp"
    return None
