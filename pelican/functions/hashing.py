"""Seeded hashes that give repeatable pseudo-random values on any partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timestamps import _c


def seeded_md5(key, seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))


def random_int(key, lo: int, hi: int, seed: int) -> Column:
    """A whole number in ``[lo, hi]``, both included, from the seeded hash of ``key``.

    The first 16 hex digits of the hash are read as an unsigned 64-bit number ``h`` and the value
    is ``lo + h mod (hi - lo + 1)``.
    """
    h = F.conv(F.substring(seeded_md5(key, seed), 1, 16), 16, 10).cast("decimal(20,0)")
    span = F.lit(hi - lo + 1).cast("decimal(20,0)")
    return (F.pmod(h, span) + F.lit(lo)).cast("int")
