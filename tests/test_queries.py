"""Test every built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from loanlake.plans.index import all_queries
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.local_spark import get_physical_plan, watching_plans

QUERIES = all_queries()

# Queries whose results are not fully specified. Other test modules check their guarantees.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_loans_borrowers",
    "approx_principal_quantiles",
    "cancellation_risk_model",
    "country_segments",
    "dimensional_model_job",
    "signing_delay_model",
    "unusual_statement_scores",
}

# Physical operators that compare all row pairs or run outside the JVM.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
]


def expected_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def assert_scalable(plan: str) -> None:
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(get_physical_plan(result_df))
    if name in QUERIES_WITHOUT_SQL:
        result_df.collect()
    else:
        assert_matches_sql(result_df, expected_sql(name), data_dir)


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def checks(request, spark):
    """Run the selected checks concurrently on one dataset, since each uses about one core."""
    data_dir = request.getfixturevalue(request.param)
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_gives_the_expected_rows
    }
    pool = ThreadPoolExecutor(4)
    with watching_plans(assert_scalable):
        yield {
            name: pool.submit(check, spark, name, data_dir)
            for name in sorted(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_gives_the_expected_rows(checks, name):
    checks[name].result()


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if expected_sql(name) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name",
    [
        "top_countries_by_principal",
        "countries_with_cancellations",
        "average_repayment_by_country",
        "loan_type_counts",
        "country_project_counts",
        "region_principal_share",
        "steepest_exposure_drops",
    ],
)
def test_ranked_reports_match_reference_order(spark, awkward_data, name):
    actual = QUERIES[name](spark, awkward_data).toArrow()
    assert (
        actual[0].to_pylist()
        == run_sql(expected_sql(name), awkward_data)[0].to_pylist()
    )


@pytest.mark.parametrize(
    "other", [[("a", 1.0)], [("a", 1.0), ("", 2.0)], [("a", 1.0), (None, 2.001)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0), (None, 2.0)], other)
