"""Reproducible uniform draws that do not depend on how data is partitioned.

``rand(seed)`` in Spark depends on the partition layout, so a re-split input would
move the start centres.  Instead each draw is a hash of its coordinates:
``u(seed, c, d)`` is the first 8 hex digits of ``md5("<seed>:<c>:<d>")`` read as an
unsigned integer and divided by 2^32, which lies in [0, 1).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, cluster_id: int, dim: int) -> float:
    """The draw for one (seed, centre, dimension) on the driver."""
    digest = hashlib.md5(f"{seed}:{cluster_id}:{dim}".encode()).hexdigest()
    return int(digest[:8], 16) / TWO_POW_32


def uniform_col(seed: Column, cluster_id: Column, dim: Column) -> Column:
    """The same draw as a Spark expression."""
    text = F.concat_ws(":", seed.cast("string"), cluster_id.cast("string"), dim.cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(TWO_POW_32)


def box_point(lo: float, hi: float, u: float) -> float:
    """``lo + u * (hi - lo)``, the one formula for a coordinate inside a bound."""
    return lo + u * (hi - lo)
