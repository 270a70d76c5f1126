"""Host names replaced by pseudonyms that only the holder of a secret can recompute.

A pseudonym is the HMAC-SHA256 of the host, so names can't be tried out without the
secret. Key and text are combined by Spark's own hash function. The key is read from a
one-row table inside the query; as a constant it would stand in every plan and event log.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import countries as country_ops

#: Block length of SHA-256 in bytes.
BLOCK = 64


def key_table(spark: SparkSession, secret: str) -> DataFrame:
    """The one row ``inner, outer``: the secret, padded to a hash block for either pass."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    return spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner binary, outer binary")


def keyed_digest(text: Column, keys: DataFrame) -> Column:
    """HMAC-SHA256 of ``text`` as 64 hexadecimal digits."""
    first = F.unhex(F.sha2(F.concat(keys.select("inner").scalar(), text.cast("binary")), 256))
    return F.sha2(F.concat(keys.select("outer").scalar(), first), 256)


def with_pseudonyms(requests: DataFrame, countries: DataFrame, secret: str) -> DataFrame:
    """``requests`` with a pseudonym for each ``host``, which keeps a country's suffix.

    Equal hosts get equal pseudonyms under one secret, in any log; '' stays ''.
    Suffixes hold a dot and digests none, so only hosts of a country end with a suffix."""
    rows = countries.select("suffix").collect()  # one row per country
    suffix = F.coalesce(country_ops.suffix_case(F.col("host"), rows, "suffix"), F.lit(""))
    digest = keyed_digest(F.col("host"), key_table(requests.sparkSession, secret))
    return requests.withColumn("host", F.when(F.col("host") == "", "").otherwise(F.concat(digest, suffix)))
