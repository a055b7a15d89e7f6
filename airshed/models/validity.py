"""Fault scoring for hourly readings, trained on historical validity flags.

Readings are binned by their deviation from the daily median, their deviation from adjacent hours,
and the number of gaps in the day. The model is the smoothed rate of invalid flags in each bin.
It is built from exact counts, so it trains in one pass and does not depend on how the rows are
partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.text import is_valid_flag, number
from airshed.operators.columns import with_columns_no_pushdown
from airshed.plans.readings import HAS_DAY_KEY, RAW_FLAGS, RAW_VALUES, with_day_key

BIN_KEY = ["level", "jump", "gaps"]
_MAX_LEVEL, _MAX_JUMP, _MAX_GAPS = 12, 8, 2
# Negative values cannot be log-scaled, so they get a dedicated level.
_NEGATIVE_LEVEL = -_MAX_LEVEL - 1
# Pseudo-count that shrinks each bin's invalid rate towards its level's rate, and each level's
# rate towards the overall rate.
_PRIOR_WEIGHT = 10


def _log_ratio_bin(
    value: str, reference: str, bins_per_log_unit: int, max_bin: int
) -> str:
    epsilon = "abs(median) / 50 + 1e-9"
    log_ratio = f"ln(abs({value}) + {epsilon}) - ln(abs({reference}) + {epsilon})"
    return f"INT(least(greatest(rint({bins_per_log_unit} * ({log_ratio})), -{max_bin}), {max_bin}))"


def assign_feature_bins(wide_df: DataFrame) -> DataFrame:
    """Explode rows with a valid day key into numeric readings with their feature bins.

    Flags are used only for the ``is_invalid`` label, never for binning.
    """
    raw_arrays = with_day_key(wide_df).selectExpr(
        "row_id",
        f"IF({HAS_DAY_KEY}, {RAW_VALUES}, NULL) AS texts",
        f"{RAW_FLAGS} AS flags",
    )
    days = (
        raw_arrays.withColumn(
            "numbers", F.transform("texts", lambda text: number(text))
        )
        .withColumn("ranked", F.expr("sort_array(array_compact(numbers))"))
        .withColumn("median", F.expr("get(ranked, INT(array_size(ranked) / 2))"))
    )
    previous_sql, next_sql = (
        f"coalesce(get(numbers, hour {offset}), median)" for offset in ("- 1", "+ 1")
    )
    readings = (
        days.selectExpr("*", "posexplode_outer(numbers) AS (hour, value)")
        .filter("value IS NOT NULL")
        .withColumns({"before": F.expr(previous_sql), "after": F.expr(next_sql)})
        .withColumn(
            "closer",
            F.expr("IF(abs(value - before) < abs(value - after), before, after)"),
        )
        .withColumn("is_invalid", ~is_valid_flag(F.expr("flags[hour]")))
    )
    level_sql = _log_ratio_bin("value", "median", 3, _MAX_LEVEL)
    bin_columns = {
        "level": F.expr(f"IF(value < 0, {_NEGATIVE_LEVEL}, {level_sql})"),
        "jump": F.expr(_log_ratio_bin("value", "closer", 2, _MAX_JUMP)),
        "gaps": F.expr(f"least(array_size(numbers) - array_size(ranked), {_MAX_GAPS})"),
    }
    return with_columns_no_pushdown(readings, bin_columns).select(
        "row_id", "hour", "value", "is_invalid", *BIN_KEY
    )


def count_by_bin(readings: DataFrame) -> DataFrame:
    """Count the total (``cells``) and ``invalid`` readings in each bin."""
    return readings.groupBy(*BIN_KEY).agg(
        F.expr("count(*) AS cells"), F.expr("count_if(is_invalid) AS invalid")
    )


def train(bin_counts: DataFrame) -> DataFrame:
    """Compute the smoothed invalid rate (``score``) of every bin, including empty bins."""
    all_bins = (
        bin_counts.sparkSession.range(_NEGATIVE_LEVEL, _MAX_LEVEL + 1, numPartitions=1)
        .selectExpr(
            "INT(id) AS level", f"explode(sequence(-{_MAX_JUMP}, {_MAX_JUMP})) AS jump"
        )
        .selectExpr("*", f"explode(sequence(0, {_MAX_GAPS})) AS gaps")
    )
    invalid_count, reading_count = bin_counts.selectExpr(
        "sum(invalid)", "sum(cells)"
    ).first()
    overall_rate = ((invalid_count or 0) + 1) / ((reading_count or 0) + 2)
    level_rate_sql = (
        f"(sum(invalid) OVER (PARTITION BY level) + {_PRIOR_WEIGHT * overall_rate!r}D)"
        f" / (sum(cells) OVER (PARTITION BY level) + {_PRIOR_WEIGHT})"
    )
    score_sql = f"(invalid + {_PRIOR_WEIGHT} * {level_rate_sql}) / (cells + {_PRIOR_WEIGHT}) AS score"
    return (
        all_bins.join(bin_counts, BIN_KEY, "left")
        .fillna(0)
        .selectExpr(*BIN_KEY, score_sql)
    )


def score(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, the estimated invalid-flag probability. The fixed-size model is broadcast."""
    return readings.join(F.broadcast(model), BIN_KEY).drop(*BIN_KEY)


def compute_roc_auc(bin_counts: DataFrame, model: DataFrame) -> float | None:
    """Return the ROC AUC for detecting invalid readings, or None if either class is missing."""
    counts_by_score = (
        score(bin_counts, model).groupBy("score").agg(F.sum("invalid"), F.sum("cells"))
    )
    u_statistic = invalid_total = cumulative_valid = 0
    for _, invalid_count, reading_count in sorted(counts_by_score.collect()):
        u_statistic += invalid_count * (
            cumulative_valid + (reading_count - invalid_count) / 2
        )
        invalid_total += invalid_count
        cumulative_valid += reading_count - invalid_count
    return (
        u_statistic / (invalid_total * cumulative_valid)
        if invalid_total and cumulative_valid
        else None
    )
