"""Event kind, which producers never write: named by the first id field present."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind names and the id field that names each, in the order they are tested.
# session_id comes last because product interactions carry one too.
KINDS: list[tuple[str, str]] = [
    ("user_click", "event_id"),
    ("product_interaction", "interaction_id"),
    ("conversion_event", "conversion_id"),
    ("user_signup", "signup_id"),
    ("session_data", "session_id"),
]

UNKNOWN = "unknown"


def event_kind(prefix: str = "") -> Column:
    """Kind of a row from its id fields; ``unknown`` when none is set.

    An empty-string id still names the kind; only null is absent.
    """
    expr = None
    for kind, field in KINDS:
        cond = F.col(prefix + field).isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(UNKNOWN))


def own_id(prefix: str = "") -> Column:
    """Value of the id field that names the row's kind (null for unknown)."""
    return F.coalesce(*[F.col(prefix + field) for _, field in KINDS])
