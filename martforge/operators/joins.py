"""Surrogate-key resolution joins.

Lookups are stored tables, so Spark knows their size in bytes: it broadcasts
a small one and shuffles a large one, where AQE splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_id(
    df: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[tuple[str, str]],
    id_col: str,
    out: str,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Add `out` = lookup `id_col` of the row whose key columns match.

    `pairs` maps columns of `df` to columns of `lookup`.  Plain equality never
    matches a null; columns of `df` named in `null_safe` match null to null.
    Unmatched rows keep a null id.  The lookup must be unique on its keys.
    """
    side = lookup.select(
        F.col(id_col).alias(out), *[F.col(r).alias(f"__r_{r}") for _, r in pairs]
    )
    cond = None
    for left, right in pairs:
        lc, rc = F.col(left), F.col(f"__r_{right}")
        term = lc.eqNullSafe(rc) if left in null_safe else (lc == rc)
        cond = term if cond is None else cond & term
    joined = df.join(side, cond, "left")
    return joined.drop(*[f"__r_{r}" for _, r in pairs])
