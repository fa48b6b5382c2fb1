"""A set of 64-bit hashes in a Bloom filter, to leave most rows out before a join.

The filter never misses a member.  It grows with the number of members, so that
few other rows pass however many there are, up to a size that may still be sent
to every task.  Beyond that it lets more rows pass, and the join that follows
still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

BITS, MOST_BITS = 26, 30  # 2**26 bits are 8 MB, 2**30 bits 128 MB
MEMBER_BITS = 16  # for each member at least: one in 200 other hashes passes


def _shifts(bits: int) -> tuple[int, int, int]:
    """Each takes other bits of a hash, as far as there are enough."""
    return 0, (64 - bits) // 2, 64 - bits


def bloom_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Filter of the hashes in a long column; at most 2**(MOST_BITS - 6) words reach the driver."""
    checkpoint_root(hashes.sparkSession)
    members = hashes.select(column).where(F.col(column).isNotNull()).checkpoint()
    bits = min(MOST_BITS, max(BITS, (MEMBER_BITS * members.count() - 1).bit_length()))
    places = F.array(*(F.shiftrightunsigned(F.col(column), s).bitwiseAND((1 << bits) - 1) for s in _shifts(bits)))
    words = (
        members.select(F.explode(places).alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every unsigned hash that is in the set, and for few others."""
    words, passes = bloom.view(np.uint64), np.ones(len(hashes), bool)
    bits = len(bloom).bit_length() + 5
    for shift in _shifts(bits):
        place = hashes >> np.uint64(shift) & np.uint64((1 << bits) - 1)
        passes &= words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
    return passes
