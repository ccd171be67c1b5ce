"""Anomaly scoring that flags rows of a new snapshot for review before a merge.

Each statement is described by a few *patterns*, such as "due_to_ibrd: down under 10% of
principal, after Repaying", that compare it with the loan's previous statement. Pattern frequencies
come from the history. A pattern seen once in ``2 ** n`` comparable cases has a surprisal of ``n``
bits, and a row's score is the sum over its patterns.

Most balances stay constant for months and then jump, so means and standard deviations are a poor
fit. Pattern counts handle this, need only one aggregation, and make every score explainable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.money import known
from loanlake.operators.skew import join_lookup, with_group_aggregates
from loanlake.operators.statements import has_key, statements
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY
from loanlake.sources.scratch import checkpoint_dataframe, materialize_to_parquet

PRINCIPAL = "orig_prin_amount"
BALANCES = [
    PRINCIPAL,
    "cancelled_amount",
    "disbursed_amount",
    "repaid_to_ibrd",
    "due_to_ibrd",
]
MONITORED_COLUMNS = ["loan_status", "country_code", "interest_rate", *BALANCES]


def _bucket_change(column: str, scale: Column, buckets: dict[str, float]) -> Column:
    """Bucket a column's change since the previous statement by direction and magnitude."""
    current = known(column)
    previous = F.col("previous")[column]
    magnitude = F.abs(current - previous) / scale
    bucket = F.coalesce(
        *(F.when(magnitude < limit, name) for name, limit in buckets.items()),
        F.lit("more"),
    )
    return (
        F.when(current.isNull(), "missing")
        .when(current < 0, "negative")
        .when(previous.isNull(), "first value")
        .when(F.abs(current - previous) < 0.005, "unchanged")
        .otherwise(
            F.concat(F.when(current > previous, "up ").otherwise("down "), bucket)
        )
    )


def _build_patterns() -> Column:
    """Build an array of ``signal``, ``outcome``, ``context`` structs, one per monitored signal."""
    principal = F.greatest(F.col("previous")[PRINCIPAL], F.lit(1.0))
    balance_buckets = {
        "under 1%": 0.01,
        "under 10%": 0.1,
        "under 50%": 0.5,
        "up to 100%": 1.001,
    }
    previous_code = F.col("previous.country_code")
    outcomes = {
        "key": F.when(has_key(), "complete").otherwise("incomplete"),
        "loan_status": F.coalesce("loan_status", F.lit("missing")),
        "country_code": F.when(
            F.col("country_code") != previous_code, "changed"
        ).otherwise("same"),
        "interest_rate": _bucket_change(
            "interest_rate", F.lit(1.0), {"under 0.5": 0.5, "under 2": 2}
        ),
    } | {
        balance: _bucket_change(balance, principal, balance_buckets)
        for balance in BALANCES
    }
    context = F.coalesce("previous.loan_status", F.lit("no status")).alias("context")
    patterns = [
        F.struct(F.lit(signal).alias("signal"), outcome.alias("outcome"), context)
        for signal, outcome in outcomes.items()
    ]
    return F.array(*patterns)


def profile_history(history_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
    """Count patterns and look up previous statements in a single pass over the history.

    The result has the ``count`` of every ``pattern``. In additional rows, ``found`` holds each loan
    and period from ``lookup_keys_df`` with that loan's ``previous`` statement.
    """
    statements_df = statements(history_df, *MONITORED_COLUMNS).withColumn(
        "statement", F.struct(PERIOD, *MONITORED_COLUMNS)
    )
    is_historical = F.col("statement").isNotNull()
    # Lookup rows sort before historical rows of the same date, so they only see earlier periods.
    loan_window = Window.partitionBy(LOAN).orderBy(PERIOD, is_historical)
    preceding_window = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        statements_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn(
            "previous", F.last("statement", ignorenulls=True).over(preceding_window)
        )
        .select(
            F.when(~is_historical, F.struct(*STATEMENT_KEY, "previous")).alias("found"),
            F.explode_outer(F.when(is_historical, _build_patterns())).alias("pattern"),
        )
        .groupBy("pattern", "found")
        .count()
    )


def _compute_surprisal(counts_df: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its count of comparable ``cases`` and its surprisal in ``bits``.

    The comparable cases are all statements with the same previous loan status.
    """
    flattened_df = counts_df.select("pattern", "pattern.*", "count")
    totals_df = with_group_aggregates(
        flattened_df, ["signal", "context"], ["outcome"], cases=(F.sum, F.col("count"))
    )
    surprisal = F.log2((F.col("cases") + 1) / F.col("count"))
    return totals_df.select("pattern", "cases", surprisal.alias("bits"))


def score_snapshot(
    history_df: DataFrame, snapshot_df: DataFrame, review_bits: float = 12.0
) -> DataFrame:
    """Score each snapshot row and report its highest-surprisal pattern as the ``reason``.

    A pattern unseen in the history counts as twice as rare as the rarest possible one. A row is
    flagged ``needs_review`` if any of its patterns is unseen or has a surprisal of at least
    ``review_bits``, or if its total score is at least twice that threshold.
    """
    lookup_keys_df = snapshot_df.filter(has_key()).select(STATEMENT_KEY).distinct()
    profile_df = materialize_to_parquet(profile_history(history_df, lookup_keys_df))
    surprisal_df = _compute_surprisal(profile_df.filter("pattern IS NOT NULL"))
    previous_df = profile_df.filter("found IS NOT NULL").select("found.*")
    unseen_bits = surprisal_df.agg(
        F.log2(2 * (F.coalesce(F.max("cases"), F.lit(0)) + 1))
    ).first()[0]
    patterns_df = checkpoint_dataframe(
        join_lookup(
            snapshot_df.select(*STATEMENT_KEY, *MONITORED_COLUMNS),
            previous_df,
            STATEMENT_KEY,
        ).select(
            *STATEMENT_KEY,
            "loan_status",
            "due_to_ibrd",
            F.col("previous")[PERIOD].alias("previous_period"),
            _build_patterns().alias("patterns"),
            F.unhex(F.md5(F.to_json("patterns"))).alias("case"),
        )
    )
    score = F.sum("bits")
    rarest = F.max(F.struct("bits", "pattern"))["pattern"]
    reason = F.format_string(
        "%s: %s, after %s", rarest.signal, rarest.outcome, rarest.context
    )
    needs_review = (F.max("bits") >= min(review_bits, unseen_bits)) | (
        score >= 2 * review_bits
    )
    scores_df = (
        patterns_df.select("case", "patterns")
        .distinct()
        .select("case", F.explode("patterns").alias("pattern"))
        .join(surprisal_df, "pattern", "left")
        .fillna(unseen_bits, ["bits"])
        .groupBy("case")
        .agg(
            score.alias("score"),
            reason.alias("reason"),
            needs_review.alias("needs_review"),
        )
    )
    return join_lookup(patterns_df.drop("patterns"), scores_df, ["case"]).drop("case")
