"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Hex id from the given key parts.

    Each part is length-prefixed before hashing, so different tuples never
    share an input; the id is the same on every run and partitioning.
    """
    pieces = []
    for p in parts:
        s = F.coalesce(p.cast("string"), F.lit(""))
        pieces += [F.when(p.isNull(), F.lit("-")).otherwise(F.length(s).cast("string")), F.lit(":"), s, F.lit("|")]
    return F.sha2(F.concat(*pieces), 256).substr(1, 32)
