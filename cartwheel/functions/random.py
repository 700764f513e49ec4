"""Repeatable pseudo-random values as column expressions.

``rand(seed)`` depends on how rows are partitioned. These draws depend only
on a seed, a tag naming the purpose, and a row's own key, so the same inputs
give the same rows on any cluster: a draw is the first 32 bits of
``md5('<seed>:<tag>:<key>')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, *key: Column) -> Column:
    """A number in [0, 2^32) fixed by (seed, tag, key)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, lo: int, hi: int, *key: Column) -> Column:
    """An integer from ``lo`` to ``hi``, both included."""
    return (F.lit(lo) + F.pmod(draw(seed, tag, *key), F.lit(hi - lo + 1))).cast("int")


def choice(values: list[str], seed: int, tag: str, *key: Column) -> Column:
    """One of ``values``; repeat an entry to weight it."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(seed, tag, 1, len(values), *key))


def uuid_text(seed: int, tag: str, *key: Column) -> Column:
    """A lowercase 8-4-4-4-12 hexadecimal id fixed by (seed, tag, key)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in key]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
