"""Find personal data by content, and replace ids by tokens that only the holder of a key can compute."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finloom.functions.columns import col, fields

#: Kinds of personal data, each with the pattern of a whole value without white space. No value fits two.
SENSITIVE_KINDS = {
    "email": r"\A[^@]+@[^@]+\.[^@]+\z",
    "phone": r"\A\+[0-9]{10,15}\z",
    "tax_id": r"\A[A-Za-z]{5}[0-9]{4}[A-Za-z]\z",
    "long_number": r"\A[0-9]{9,18}\z",
}
BLOCK_BYTES = 64  # of SHA-256


def sensitive_columns(df: DataFrame) -> DataFrame:
    """Per text column: how many values are filled, how many of them are of each kind, and as ``tag`` the kind of more than
    half of them. One pass over the table; names play no part."""
    names = [name for name, kind in fields(df).items() if isinstance(kind, T.StringType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, filled long, email long, phone long, tax_id long, long_number long, tag string")
    kinds = []
    for k, name in enumerate(names):
        value = F.regexp_replace(col(name), r"(?U)\s", "")
        kind = F.when(value == "", None)
        for label, pattern in SENSITIVE_KINDS.items():
            kind = kind.when(value.rlike(pattern), label)
        kinds.append(kind.when(value.isNotNull(), "other").alias(f"k{k}"))
    counts = df.select(*kinds).agg(*(
        F.struct(F.lit(name).alias("column_name"), F.count(f"k{k}").alias("filled"),
                 *(F.count_if(F.col(f"k{k}") == label).alias(label) for label in SENSITIVE_KINDS)).alias(f"c{k}")
        for k, name in enumerate(names)))
    tag = F.coalesce(*(F.when(F.col(label) * 2 > F.col("filled"), label) for label in SENSITIVE_KINDS))
    return counts.select(F.inline(F.array(*counts.columns))).withColumn("tag", tag)


def with_tokens(df: DataFrame, key: bytes, ids: Sequence[str]) -> DataFrame:
    """Replace each id column by a keyed token: the id's HMAC-SHA256 written with the letters a to p.

    Equal ids give equal tokens in every table, and nobody can compute them without the key; null stays null. The key comes
    in through a subquery, so neither it nor anything made from it stands in the query's plan.
    """
    if not key:
        raise ValueError("The key must not be empty")
    padded = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))]
    secret = df.sparkSession.createDataFrame(pads, "inner_pad binary, outer_pad binary")
    inner, outer = (secret.select(name).scalar() for name in secret.columns)

    def token(name: str) -> F.Column:
        first = F.unhex(F.sha2(F.concat(inner, col(name).cast("binary")), 256))
        return F.translate(F.sha2(F.concat(outer, first), 256), "0123456789abcdef", "abcdefghijklmnop")

    return df.withColumns({name: token(name) for name in ids})
