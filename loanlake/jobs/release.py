"""Pre-merge completeness checks for a delivery.

A merge keyed on period never adds rows to an existing period. A new period with many missing loans
would therefore stay incomplete permanently, so it is held back instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.labels import filled, is_non_empty
from loanlake.jobs.history import store
from loanlake.operators.skew import join_lookup
from loanlake.operators.statements import in_periods, collect_periods
from loanlake.schema import LOAN, PERIOD
from loanlake.session import run_concurrently
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet

BASELINE_PERIOD_COL = "baseline_period"


def _with_baselines(snapshot_periods_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the nearest history period with loans, and a ``knows`` flag for existing periods."""
    history_periods_df = history_df.groupBy(PERIOD).agg(
        (F.count(filled(LOAN)) > 0).alias("filled")
    )
    period = F.col(PERIOD)
    candidate = F.when(F.col("filled"), F.col(PERIOD))
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    earlier = F.max(candidate).over(Window.orderBy(period))
    later = F.min(candidate).over(Window.orderBy(period.desc()))
    nearest = F.when(later - period < period - earlier, later).otherwise(
        F.coalesce(earlier, later)
    )
    return (
        snapshot_periods_df.join(history_periods_df, PERIOD, "full")
        .withColumns(
            {
                BASELINE_PERIOD_COL: F.when(period.isNotNull(), nearest),
                "knows": F.isnotnull("filled"),
            }
        )
        .filter(F.col("row_count").isNotNull())
    )


def classify_periods(
    history_df: DataFrame, snapshot_df: DataFrame, max_missing_percent: int = 10
) -> DataFrame:
    """Return one row per snapshot period with its ``verdict`` and supporting counts.

    A period is 'undated' if null and 'known' if it already exists in the history. It is
    'incomplete' if more than ``max_missing_percent`` of its baseline's loans are missing, and
    otherwise 'released'. The baseline is the nearest history period with loans (earlier on a tie).
    """
    snapshot_periods_df = snapshot_df.groupBy(PERIOD).agg(
        F.count("*").alias("row_count"), F.count_distinct(filled(LOAN)).alias("loans")
    )
    periods_df = materialize_to_parquet(
        _with_baselines(snapshot_periods_df, history_df)
    )
    is_baseline = in_periods(
        collect_periods(
            periods_df.select(F.col(BASELINE_PERIOD_COL).alias(PERIOD)).dropna()
        )
    )
    expected_df = (
        history_df.filter(is_baseline & is_non_empty(LOAN))
        .select(PERIOD, LOAN)
        .distinct()
    )
    expected_df = expected_df.toDF(BASELINE_PERIOD_COL, LOAN)
    matched_df = (
        join_lookup(
            snapshot_df.select(PERIOD, LOAN),
            periods_df.select(PERIOD, BASELINE_PERIOD_COL),
            [PERIOD],
        )
        .distinct()
        .join(expected_df, [BASELINE_PERIOD_COL, LOAN], "left_semi")
    )
    baseline_counts_df = expected_df.groupBy(BASELINE_PERIOD_COL).agg(
        F.count("*").alias("expected")
    )
    counts_df = (
        periods_df.join(baseline_counts_df, BASELINE_PERIOD_COL, "left")
        .join(
            matched_df.groupBy(PERIOD).agg(F.count("*").alias("present")),
            PERIOD,
            "left",
        )
        .fillna(0, ["expected", "present"])
    )
    missing_count = F.col("expected") - F.col("present")
    verdict = (
        F.when(F.col(PERIOD).isNull(), "undated")
        .when(F.col("knows"), "known")
        .when(
            missing_count * 100 > F.col("expected") * max_missing_percent, "incomplete"
        )
        .otherwise("released")
    )
    return counts_df.select(
        *(PERIOD, "row_count", "loans", BASELINE_PERIOD_COL),
        F.col("expected").alias("expected_loans"),
        missing_count.alias("missing_loans"),
        verdict.alias("verdict"),
    )


def release_complete_periods(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    output: Folder,
    max_missing_percent: int = 10,
) -> DataFrame:
    """Split a snapshot into the ``released`` (ready to merge) and ``held_back`` tables.

    Held-back rows include their period's ``verdict``. Returns the :func:`classify_periods` result.
    """
    verdicts_df = materialize_to_parquet(
        classify_periods(history_df, snapshot_df, max_missing_percent)
    )
    classified_df = join_lookup(
        snapshot_df, verdicts_df.select(PERIOD, "verdict"), [PERIOD]
    )
    classified_df, is_released = (
        classified_df.fillna("undated", ["verdict"]),
        F.col("verdict") == "released",
    )
    run_concurrently(
        output.spark,
        [
            lambda: store(
                classified_df.filter(is_released).drop("verdict"), output / "released"
            ),
            lambda: store(classified_df.filter(~is_released), output / "held_back"),
        ],
    )
    return verdicts_df
