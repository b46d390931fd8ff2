"""Column expressions shared by every job: decoding, parsing, time, kinds, money."""

from sitestream.functions.parsing import decode_body, parse_body, is_empty_body, is_malformed
from sitestream.functions.times import event_time, utc_date, utc_hour, week_monday
from sitestream.functions.kinds import event_kind, own_id, KINDS
from sitestream.functions.money import cents
from sitestream.functions.encoding import encode_event

__all__ = [
    "decode_body",
    "parse_body",
    "is_empty_body",
    "is_malformed",
    "event_time",
    "utc_date",
    "utc_hour",
    "week_monday",
    "event_kind",
    "own_id",
    "KINDS",
    "cents",
    "encode_event",
]
