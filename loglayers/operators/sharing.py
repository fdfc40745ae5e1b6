"""A copy of the log that can leave the house: clients can be followed but not recognised."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglayers.operators.layers import raw_fields


def pseudonym(text: Column, purpose: str, secret: bytes) -> Column:
    """A keyed pseudonym (32 hex digits of HMAC-SHA-256); null and ``-`` stay.

    Equal texts have equal pseudonyms under one secret and purpose.  Nobody
    without the secret can test a guess.  Built-in functions would show the
    secret in query plans and event logs, so it travels inside the function.
    """
    key = hmac.digest(secret, purpose.encode(), "sha256")

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        known = {text: hmac.digest(key, text.encode(), "sha256").hex()[:32] for text in texts.unique() if text is not None}
        return texts.map(known)

    return F.when(text.isNull() | (text == "-"), text).otherwise(keyed(text))


def shareable_log(parsed: DataFrame, secret: bytes) -> DataFrame:
    """One row per parsed log line, with pseudonyms for address and user, and addresses of pages cut before ``?`` or ``#``.

    Ident and zone are dropped, since they could tell a client by its place.
    The same ``secret`` gives the same pseudonyms in every run.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    raw = raw_fields(parsed, keep=["log_file", "line_no", "auth_user", "agent"])
    bare = lambda column: F.regexp_extract(column, r"^[^?#]*", 0)
    return raw.select(
        "log_file",
        "line_no",
        pseudonym(F.col("ip"), "client", secret).alias("client"),
        pseudonym(F.col("auth_user"), "account", secret).alias("account"),
        "datetime",
        "method",
        bare("request").alias("path"),
        "status_code",
        "size",
        bare("referrer").alias("referrer"),
        "agent",
    )
