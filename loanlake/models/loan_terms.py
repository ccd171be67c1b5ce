"""Predict loan outcomes from the terms known at approval.

Both models are generalized linear models over region, country, loan type, size and approval date.
Loans approved in a year divisible by four form the holdout set, so their scores measure
out-of-sample performance.
"""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.cleaning import signing_days
from loanlake.operators.statements import latest_statements
from loanlake.schema import CANCELLED_STATUSES, LOAN
from loanlake.sources.scratch import checkpoint_dataframe

APPROVAL_DATE_COL = "board_approval_date"
CATEGORICAL_COLUMNS = ["region", "country_code", "loan_type"]

# Categorical values are hashed into a fixed number of features. Hashing needs no vocabulary, so
# invalid values can't inflate the model and unseen categories are harmless.
NUM_FEATURES = 1 << 14
TYPICAL_PRINCIPAL = 3e7
MAX_DELAY_DAYS = 36_525.0


def _build_loan_features(
    df: DataFrame, target_source_col: str, target: Column
) -> DataFrame:
    """Return one row per loan with an approval date: ``held_out``, ``features`` and the target."""
    principal = F.col("orig_prin_amount")
    feature_exprs = {name: F.upper(F.trim(name)) for name in CATEGORICAL_COLUMNS} | {
        "log_size": F.when(principal > 0, F.log(principal / TYPICAL_PRINCIPAL)),
        "decades": (F.year(APPROVAL_DATE_COL) - 2000) / 10,
    }
    loans_df = (
        latest_statements(
            df,
            *CATEGORICAL_COLUMNS,
            "orig_prin_amount",
            APPROVAL_DATE_COL,
            target_source_col,
        )
        .filter(F.col(APPROVAL_DATE_COL).isNotNull())
        .withColumns(feature_exprs)
        .select(
            LOAN,
            (F.year(APPROVAL_DATE_COL) % 4 == 0).alias("held_out"),
            target,
            *feature_exprs,
        )
    )
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=NUM_FEATURES
    )
    return hasher.transform(checkpoint_dataframe(loans_df))


def _compute_label_stats(train_df: DataFrame) -> tuple[int, float, float]:
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    return row_count, min_label or 0.0, max_label or 0.0


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Build the model's linear predictor over the sparse ``features`` as a column expression.

    ``model.transform`` would ship the training summary, and with it the session, to every task.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def predict_cancellation_risk(df: DataFrame, prior_strength: float = 2.0) -> DataFrame:
    """Predict each loan's cancellation probability using logistic regression.

    ``prior_strength`` is the precision of a normal prior on the coefficients. It shrinks countries
    with few loans toward their region, and its effect decreases as the number of loans grows.
    """
    is_cancelled = F.col("loan_status").isin(CANCELLED_STATUSES).eqNullSafe(True)
    loans_df = _build_loan_features(df, "loan_status", is_cancelled.alias("cancelled"))
    train_df = loans_df.filter("NOT held_out").selectExpr(
        "features", "double(cancelled) AS label"
    )
    row_count, min_label, max_label = _compute_label_stats(train_df)
    if min_label == max_label:
        risk = F.lit((min_label * row_count + 1) / (row_count + 2))
    else:
        estimator = LogisticRegression(
            regParam=prior_strength / row_count, standardization=False, tol=1e-3
        )
        risk = 1 / (1 + F.exp(-_linear_score(estimator.fit(train_df))))
    return loans_df.select(LOAN, "held_out", "cancelled", risk.alias("risk"))


def predict_signing_delay(df: DataFrame, prior_strength: float = 2.0) -> DataFrame:
    """Predict each loan's days from approval to signing using ridge regression on the log delay.

    Delays are long-tailed and loan terms affect them multiplicatively. Fitting on a log scale
    estimates the typical delay rather than a mean skewed by a few very late signings.
    """
    actual_days = F.when(signing_days() >= 0, signing_days())
    loans_df = _build_loan_features(
        df, "agreement_signing_date", actual_days.alias("actual_days")
    )
    train_df = loans_df.filter("NOT held_out AND actual_days IS NOT NULL").selectExpr(
        "features", "log1p(actual_days) AS label"
    )
    row_count, min_label, max_label = _compute_label_stats(train_df)
    if min_label == max_label:
        log_days = F.lit(min_label)
    else:
        estimator = LinearRegression(
            regParam=prior_strength / row_count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-3,
        )
        log_days = _linear_score(estimator.fit(train_df))
    predicted_days = F.least(
        F.greatest(F.expm1(log_days), F.lit(0.0)), F.lit(MAX_DELAY_DAYS)
    )
    return loans_df.select(
        LOAN, "held_out", "actual_days", predicted_days.alias("predicted_days")
    )
