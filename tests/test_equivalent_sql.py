"""Check each query against its equivalent DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daytally.plans.catalog import QUERIES
from tests.support import sort_nulls_last

# Approximations, models and rendered documents are tested separately.
NO_SQL_EQUIVALENT = {
    "approx_active_chats",
    "approx_arrival_lag",
    "classify_free_text",
    "feed_to_mailbox",
    "forecast_sleep",
    "predict_abandonment",
    "predict_goal_attainment",
    "reply_keyboards",
    "report_mail_messages",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as each is too small to use all cores."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(NO_SQL_EQUIVALENT))
@pytest.mark.parametrize("tables", ["odd_tables"])
def test_query_without_sql_equivalent_handles_edge_case_rows(results, tables, name):
    assert results[name, tables].result().num_rows > 0


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_query_handles_empty_tables(results, tables, name):
    one_row_per_layer = name == "purge_closed_chats"
    assert results[name, tables].result().num_rows == (5 if one_row_per_layer else 0)


def _to_sorted_rows(table):
    return sort_nulls_last(tuple(row.values()) for row in table.to_pylist())


def _with_tolerance(row):
    return tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)
