"""Check that each query with a SQL definition matches it exactly and uses no Python UDFs or cross joins."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from salesloom.plans.catalog import QUERIES
from salesloom.plans.definitions import has_sql_definition, load_sql_definition
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def folders(awkward_dir, data_root) -> dict[str, str]:
    return {"awkward": awkward_dir, "sample": str(data_root / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(name: str, tables: str):
        result_df = QUERIES[name](spark.newSession(), folders[tables])
        assert not re.search(
            "Cartesian|NestedLoop|Python",
            result_df._jdf.queryExecution().executedPlan().toString(),
        )
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = (
        connect_duckdb(folders[tables]).sql(load_sql_definition(name)).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
