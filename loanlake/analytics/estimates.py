"""Approximate aggregations and sampling, with bounded result sizes regardless of input volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.labels import region_label
from loanlake.functions.money import round_to_cents
from loanlake.operators.running import with_running_total
from loanlake.operators.statements import closing_statements
from loanlake.schema import LOAN, PERIOD


def estimate_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct loans and borrowers per region and year; a null year means all years.

    One HyperLogLog sketch with ``2 ** precision`` buckets is built per raw region value and
    year, then merged for the coarser groups. The default has a standard error of 0.8%.
    """
    metric_cols = {"approx_loans": LOAN, "approx_borrowers": "borrower"}

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, so add a prefix to count them as a distinct value.
        return F.hll_sketch_agg(F.concat(F.lit("="), column), precision)

    return (
        df.filter(F.col(PERIOD).isNotNull())
        .groupBy("region", F.year(PERIOD).alias("period_year"))
        .agg(
            *(build_sketch(column).alias(name) for name, column in metric_cols.items())
        )
        .withColumn("region", region_label())
        .groupingSets([["region", "period_year"], ["region"]], "region", "period_year")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_cols
            )
        )
    )


def estimate_principal_quantiles(df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate principal quantiles per loan type and year, with rank error up to ``1 / accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "orig_prin_amount", list(probabilities.values()), accuracy
    )
    return (
        df.dropna(subset=["loan_type", PERIOD, "orig_prin_amount"])
        .groupBy("loan_type", F.year(PERIOD).alias("period_year"))
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def draw_monetary_unit_sample(df: DataFrame, num_points: int = 200) -> DataFrame:
    """Draw a deterministic sample of loans, weighted by current outstanding balance.

    Balances are accumulated in loan number order and sampled at the midpoints of ``num_points``
    equal intervals. ``hits`` counts the points in a loan's range, using exact integer arithmetic.
    """
    balances = (
        closing_statements(df, "due_to_ibrd")
        .select(
            LOAN,
            (round_to_cents("due_to_ibrd") * 100).cast("bigint").alias("due_cents"),
        )
        .filter(F.col("due_cents") > 0)
    )
    cumulative_df, total_cents = with_running_total(
        balances, "cumulative_cents", "due_cents", order=LOAN
    )

    def count_points_up_to(cents_sql: str) -> Column:
        numerator_sql = (
            f"cast({cents_sql} AS decimal(20, 0)) * {2 * num_points} + {total_cents}BD"
        )
        return F.expr(f"({numerator_sql}) DIV {2 * max(total_cents, 1)}BD")

    hits = count_points_up_to("cumulative_cents") - count_points_up_to(
        "cumulative_cents - due_cents"
    )
    return cumulative_df.withColumn("hits", hits.cast("int")).filter(F.col("hits") > 0)
