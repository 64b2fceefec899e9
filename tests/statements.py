"""Helpers for comparing queries with their reference SQL on four datasets.

`sample` is the sample data on the default code paths, `lopsided` is a skewed, dirtier copy on the large-data paths,
`crowded` has many ties and boundary values, and `empty` has no rows.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module

import pytest

from nightledger.session import session_settings
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql

DATASETS = ("sample", "lopsided", "crowded", "empty")
# Run queries concurrently because a single query on small tables leaves most cores idle.
MAX_CONCURRENT_QUERIES = 4


def build_query_test_params(*packages):
    """Return pytest params pairing each query in `packages` with its same-named reference SQL, once per dataset."""
    cases = []
    for package in packages:
        sql_by_name = vars(import_module(f"{package}.expected_sql"))
        for name, query in vars(import_module(f"{package}.queries")).items():
            if callable(query) and (sql := sql_by_name.get(name.upper())):
                cases += [
                    pytest.param((query, sql, dataset), id=f"{name}-{dataset}")
                    for dataset in DATASETS
                ]
    return cases


@contextmanager
def running_comparisons(request):
    """Submit a comparison for each selected test in the module and yield the futures keyed by `case`."""
    spark = request.getfixturevalue("spark")

    def assert_matches_sql(query, sql, dataset, data_dir):
        session = spark.newSession()
        with session_settings(
            session, LARGE_DATA_CONF if dataset == "lopsided" else {}
        ):
            result_df, (columns, rows) = query(session, data_dir), run_sql(
                data_dir, sql
            )
            assert (
                result_df.columns == columns
            ), f"{result_df.columns} are not {columns}"
            assert_same_rows(result_df.collect(), rows)

    selected_cases = (
        test.callspec.params["case"]
        for test in request.session.items
        if test.module is request.module
    )
    data_dirs = {
        case: request.getfixturevalue(f"{case[2]}_dir") for case in selected_cases
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            case: pool.submit(assert_matches_sql, *case, data_dir)
            for case, data_dir in data_dirs.items()
        }
        pool.shutdown(cancel_futures=True)
