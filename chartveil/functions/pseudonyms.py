"""Pseudorandom research ids and date offsets that are unpredictable without the secret key.

Values are derived deterministically from the key, so task retries produce the same results.
"""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Research patient ids range from 999999 to 9999999998, a total of 99,990 * 100,000 values.
FIRST_PATID = 999_999
PATID_FACTORS = (99_990, 100_000)
PATID_COUNT = PATID_FACTORS[0] * PATID_FACTORS[1]

# Each patient's dates are shifted back by 1 to 364 days.
MAX_SHIFT_DAYS = 364

FEISTEL_PASSES = 8


def generate_secret() -> str:
    """Return a random 256-bit secret as a hex string."""
    return secrets.token_hex(32)


class SecretKey:
    """A master secret used to derive an independent 128-bit key for each purpose."""

    def __init__(self, spark: SparkSession, secret: str) -> None:
        self._spark = spark
        self._secret = secret.encode()

    def derive(self, purpose: str) -> str:
        return hmac.digest(self._secret, purpose.encode(), "sha256")[:16].hex()

    def hidden(self, *purposes: str) -> Column:
        """Return the keys for ``purposes`` as an array column, keeping them out of query plans.

        Spark prints literals in query plans and event logs, in some cases even with redaction
        enabled. It never prints table rows, so the keys come from a one-row scalar subquery.
        """
        keys_table = pa.table(
            {"keys": [[self.derive(purpose) for purpose in purposes]]}
        )
        return self._spark.createDataFrame(keys_table).scalar()


def permute(
    df: DataFrame, column: str, key: SecretKey, factors: tuple[int, int]
) -> DataFrame:
    """Apply a keyed permutation to a column of integers in ``[0, factors[0] * factors[1])``.

    This is the FE1 Feistel network of Bellare, Ristenpart, Rogaway and Stegers, "Format-Preserving
    Encryption" (2009). Every round is invertible, so outputs never collide.
    """
    high_size, low_size = factors

    def apply_round(value: Column, round_key: Column) -> Column:
        high = F.call_function("div", value, F.lit(low_size))
        low = value % low_size
        return low * high_size + (high + _keyed_hash(round_key, low)) % high_size

    round_keys = key.hidden(
        *(f"permutation-{round_index}" for round_index in range(FEISTEL_PASSES))
    )
    return (
        df.withColumn("pass_keys", round_keys)
        .withColumn(
            column, F.aggregate("pass_keys", F.col(column).cast("bigint"), apply_round)
        )
        .drop("pass_keys")
    )


def with_patid(df: DataFrame, index: Column, key: SecretKey) -> DataFrame:
    """Add ``patid``, the research id at the zero-based ``index`` in the keyed permutation."""
    permuted_df = permute(df.withColumn("patid", index), "patid", key, PATID_FACTORS)
    return permuted_df.withColumn("patid", F.col("patid") + FIRST_PATID)


def date_offset(pat_id: Column, key: SecretKey) -> Column:
    """Return the offset in days, from -364 to -1, applied to all of a patient's dates."""
    return (
        -1 - _keyed_hash(key.hidden("date-shift")[0], pat_id) % MAX_SHIFT_DAYS
    ).cast("int")


def hashed_sort_key(source_id: Column, key: SecretKey) -> Column:
    """Return a hashed sort key that obscures the order in which source ids were issued."""
    return F.xxhash64(key.hidden("order"), source_id)


def _keyed_hash(key: Column, value: Column) -> Column:
    """Return the first 60 bits of the SHA-256 digest of the concatenated key and value."""
    digest = F.sha2(F.concat(key, value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
