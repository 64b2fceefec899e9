"""Check that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from tests.statements import running_comparisons, build_query_test_params

PACKAGES = ("plans", "fraud", "quality", "analytics", "streaming")


@pytest.fixture(scope="module")
def comparisons(request):
    with running_comparisons(request) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", build_query_test_params(*(f"nightledger.{package}" for package in PACKAGES))
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
