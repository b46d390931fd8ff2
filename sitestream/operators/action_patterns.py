"""Ordered action patterns that many visitor sessions share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer than any pattern can be; Spark's own default would cut patterns at ten actions.
ANY_LENGTH = 1 << 30


def frequent_action_patterns(sessions: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Patterns that at least ``min_share`` of all sessions with ``actions`` hold, others in between or not.

    Sessions are projected by growing prefixes: a longer pattern is looked for
    only in what follows its beginning, in the sessions that have it. Null
    actions are skipped; empty sessions count in the share.
    """
    steps = sessions.where(F.col("actions").isNotNull()).select(
        F.transform(F.filter("actions", lambda a: a.isNotNull()), lambda a: F.array(a)).alias("sequence")
    )
    total = steps.count()
    if not total:
        return sessions.sparkSession.createDataFrame([], "pattern array<string>, sessions long, share double")
    found = PrefixSpan(minSupport=min_share, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(steps)
    return found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share")).where(F.size("pattern") > 0)
