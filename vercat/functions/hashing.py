"""Content fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multihash prefix of a SHA-256 digest: code 0x12 (sha2-256), length 0x20 (32 bytes).
SHA256_MULTIHASH_PREFIX = "1220"


def sha256_multihash(c: Column) -> Column:
    """``1220`` followed by the lowercase hex SHA-256 of the text's UTF-8 bytes; null stays null."""
    return F.concat(F.lit(SHA256_MULTIHASH_PREFIX), F.sha2(c, 256))
