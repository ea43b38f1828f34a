"""Keyed pseudonyms as column expressions: without the secret they can't be computed from the values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
HALF = 0xFFFFFFFF


def keyed_digest(secret: str, *parts: Column | str) -> Column:
    """A hex digest of ``parts`` under ``secret``; null if a part is null."""
    text = F.concat(F.lit(secret), *[F.concat(F.lit("\x1f"), F.lit(p) if isinstance(p, str) else p.cast("string")) for p in parts])
    return F.sha2(F.concat(F.lit(secret), F.sha2(text, 256)), 256)


def digest_number(digest: Column, place: int = 0) -> Column:
    """The 32-bit number at ``place`` of a hex digest."""
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def pseudonym_id(value: Column, secret: str) -> Column:
    """A one-to-one mapping of 64-bit ids onto each other.

    A Feistel network: each round mixes one half of the id with a keyed digest of the other
    and swaps them.  Every round can be undone, so two ids never get one pseudonym.
    """
    halves = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(F.lit(HALF)).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, lambda h, k: F.struct(
        h["right"].alias("left"), h["left"].bitwiseXOR(digest_number(keyed_digest(secret, "id", k, h["right"]))).alias("right")))
    joined = F.shiftleft(mixed["left"], 32).bitwiseOR(mixed["right"])
    return F.when(value.isNotNull(), joined)
