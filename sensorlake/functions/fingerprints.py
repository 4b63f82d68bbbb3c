"""Hash fingerprints for comparing large sets without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, lit, struct, xxhash64


def set_fingerprint(*cols: Column | str) -> Column:
    """Aggregate a group's rows into a 128-bit fingerprint. The rows must be distinct.

    The result is order-independent, so each task can partially aggregate before the shuffle.
    """
    hashes = (
        bit_xor(xxhash64(lit(salt), *cols)).alias(salt) for salt in ("left", "right")
    )
    return struct(*hashes).alias("fingerprint")
