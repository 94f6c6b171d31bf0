"""Statistics helpers that stay distributed: shares of a total and exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accuracy of the quantile sketch used to bracket an exact median; the sketch's
# rank error is at most 1 / accuracy, and the bracket is ten times wider.
MEDIAN_SKETCH_ACCURACY = 100_000
MEDIAN_BRACKET = 10.0 / MEDIAN_SKETCH_ACCURACY


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (runs one small job)."""
    return df.first()[0]


def share_of_total(groups: DataFrame, measure: str, share_col: str, within=()) -> DataFrame:
    """Add `share_col` = measure / total measure (within the `within` groups).

    Within keys, the totals are an aggregate of the already aggregated groups,
    attached by an equi-join on those keys.  Without keys the grand total is
    a single number, computed by one small job over the groups and attached as
    a literal, so no window collects all groups in one task and no row is
    paired with a broadcast row.
    """
    keys = list(within)
    if keys:
        totals = groups.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
            F.sum(measure).alias("_total"))
        joined = groups.join(totals, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
        joined = joined.drop(*[f"_k{i}" for i in range(len(keys))])
    else:
        total = scalar(groups.agg(F.sum(measure)))
        joined = groups.withColumn("_total", F.lit(total).cast("double"))
    return joined.withColumn(share_col, F.col(measure) / F.col("_total")).drop("_total")


def exact_median(values: DataFrame, group_cols, value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of `value_col` per group without collecting a group in one task.

    Pass 1 counts each group and brackets its median with a quantile sketch
    (bounded memory per group).  Pass 2 counts the values below the bracket and
    keeps only the values inside it, a tiny fraction of each group, which are
    ranked to find the middle value (or the mean of the two middle values).
    """
    keys = list(group_cols)
    v = F.col(value_col)
    lo_q, hi_q = max(0.0, 0.5 - MEDIAN_BRACKET), min(1.0, 0.5 + MEDIAN_BRACKET)
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    bkeys = [f"_k{i}" for i in range(len(keys))]
    bounds = values.groupBy(*renamed).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [lo_q, hi_q], MEDIAN_SKETCH_ACCURACY).alias("_b"),
    ).select(*bkeys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    cond = [F.col(k).eqNullSafe(F.col(b)) for k, b in zip(keys, bkeys)]
    tagged = values.where(v.isNotNull()).join(bounds, cond).select(*bkeys, value_col, "_n", "_lo", "_hi")
    below = (tagged.where(F.col(value_col) < F.col("_lo"))
             .groupBy(*[F.col(b).alias(f"_c{b}") for b in bkeys]).agg(F.count(F.lit(1)).alias("_below")))
    inside = tagged.where((F.col(value_col) >= F.col("_lo")) & (F.col(value_col) <= F.col("_hi")))
    inside = inside.join(below, [F.col(b).eqNullSafe(F.col(f"_c{b}")) for b in bkeys], "left").select(
        *bkeys, value_col, "_n", F.coalesce("_below", F.lit(0)).alias("_below"))
    # Equal values are counted before they are ranked, so ties never meet in one task.
    counted = inside.groupBy(*bkeys, value_col, "_n", "_below").agg(F.count(F.lit(1)).alias("_equal"))
    w = Window.partitionBy(*bkeys).orderBy(value_col)
    ranked = counted.withColumn("_end", F.sum("_equal").over(w) + F.col("_below"))
    lo_rank = F.floor((F.col("_n") - 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2)
    holds = lambda rank: (F.col("_end") - F.col("_equal") <= rank) & (rank < F.col("_end"))
    mid = ranked.where(holds(lo_rank) | holds(hi_rank))
    return mid.groupBy(*[F.col(b).alias(k) for b, k in zip(bkeys, keys)]).agg(F.avg(value_col).alias(out_col))
