"""Stable pseudonyms for user ids and e-mail addresses."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitestream.operators.identity import email_norm


def pseudonym(text: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text under a secret key, as lower-case hex; null stays null.

    The key travels inside the function, so query plans and their logs don't show it.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def keyed_digest(texts: pd.Series) -> pd.Series:
        start = hmac.new(secret, digestmod="sha256")

        def digest(value: str) -> str:
            state = start.copy()
            state.update(value.encode())
            return state.hexdigest()

        return texts.map(digest, na_action="ignore")

    return keyed_digest(text)


def pseudonymise(landed: DataFrame, key: str) -> DataFrame:
    """Landed rows with pseudonyms for ``user_id``, as stored, and ``email``, whose case and padding don't count."""
    return landed.withColumns({"user_id": pseudonym(F.col("user_id"), key), "email": pseudonym(email_norm(), key)})
