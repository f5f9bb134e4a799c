"""A copy of the clean table to share with others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import client_address


def keyed_digest(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` in hex, from built-in functions.

    ``key`` has at most 64 bytes, the block size of SHA-256.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymized(logs: DataFrame, key: bytes) -> DataFrame:
    """``logs`` with a pseudonym for each client address and without query
    strings.

    Equal addresses, trimmed of spaces, get equal pseudonyms as long as the key
    stays the same.  Nobody can find an address by trying all of them without
    the key, which is in none of the rows.
    """
    client = client_address()
    pseudonym = F.concat(F.lit("client-"), keyed_digest(client, key))
    return logs.withColumns(
        {
            "ip_address": F.when(client.isNotNull(), pseudonym).otherwise(F.trim("ip_address")),
            "endpoint": F.substring_index("endpoint", "?", 1),
        }
    )
