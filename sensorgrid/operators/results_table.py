"""Maintenance of the results table: compaction, upsert and reconciliation.

Keys are (deviceid, latitude, longitude, ctime) with NULL equal to NULL, so
joins on them use null-safe equality and grouping treats NULLs as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.schemas import RESULT_COLUMNS, RESULT_KEY


def _key_match(left: str, right: str):
    cond = None
    for k in RESULT_KEY:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def dedupe_results(stored: DataFrame) -> DataFrame:
    """One row per key with the values of one of its rows and the number of stored copies."""
    return (stored.groupBy(*RESULT_KEY)
            .agg(F.min(F.struct("radiation", "air")).alias("_v"), F.count(F.lit(1)).alias("copies"))
            .select(*RESULT_KEY, "_v.radiation", "_v.air", "copies"))


def upsert_results(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The table after merging ``new`` into ``stored``: new values win, other keys keep one stored row."""
    kept = dedupe_results(stored).drop("copies")
    fresh = dedupe_results(new).drop("copies")
    untouched = kept.alias("s").join(fresh.alias("n"), _key_match("s", "n"), "left_anti")
    return fresh.select(*RESULT_COLUMNS).unionByName(untouched.select(*RESULT_COLUMNS))


def _differs(a: str, b: str):
    x, y = F.col(a), F.col(b)
    both_nan = F.isnan(x) & F.isnan(y)
    close = (x == y) | (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)))
    same = (x.isNull() & y.isNull()) | both_nan | (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & close)
    return ~F.coalesce(same, F.lit(False))


def reconcile(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keys in the overlap of both tables with status both / stored_only / new_only and value differences.

    Stored rows count when their ctime is a whole minute; the overlap runs
    from the earliest new window to the latest stored window, inclusive.
    """
    whole = F.pmod(F.unix_micros("ctime"), F.lit(60_000_000)) == 0
    s = dedupe_results(stored.where(whole)).drop("copies")
    n = dedupe_results(new).drop("copies")
    lo = n.select(F.min("ctime")).scalar()
    hi = s.select(F.max("ctime")).scalar()
    s = s.where((F.col("ctime") >= lo) & (F.col("ctime") <= hi))
    n = n.where((F.col("ctime") >= lo) & (F.col("ctime") <= hi))
    joined = s.alias("s").join(n.alias("n"), _key_match("s", "n"), "full_outer")
    key = [F.coalesce(F.col(f"s.{k}"), F.col(f"n.{k}")).alias(k) for k in RESULT_KEY]
    in_s = F.col("s.deviceid").isNotNull()
    in_n = F.col("n.deviceid").isNotNull()
    status = F.when(in_s & in_n, "both").when(in_s, "stored_only").otherwise("new_only")
    out = joined.select(*key, status.alias("status"),
                        F.col("s.radiation").alias("stored_radiation"), F.col("s.air").alias("stored_air"),
                        F.col("n.radiation").alias("new_radiation"), F.col("n.air").alias("new_air"))
    differs = (F.col("status") == "both") & (_differs("stored_radiation", "new_radiation")
                                             | _differs("stored_air", "new_air"))
    return out.withColumn("differs", differs)
