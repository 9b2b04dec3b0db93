"""Every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.catalog import QUERIES
from tallyhouse.defaults import AS_OF
from tallyhouse.plans.build import Build, DataTestMode
from tallyhouse.plans.models import MODELS
from tallyhouse.sql_definitions import load_definition
from tests.support import assert_tables_equal, run_sql, to_arrow

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(tallyhouse.__file__).parent.glob("*/sql/*.sql")
}
TABLES = [name for name in MODELS if name in SQL_DEFINITION_NAMES]
EDGE_CASE_FOLDERS = ["awkward", "empty"]

# For edge-case data, compare the tables after one shared build instead of rebuilding per query.
CASES = [
    (name, folder)
    for folder in ["sample", *EDGE_CASE_FOLDERS]
    for name in QUERIES
    if name in SQL_DEFINITION_NAMES and (folder == "sample" or name not in TABLES)
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. These small jobs mostly wait, so they run concurrently."""

    def run_query(name, folder):
        return to_arrow(QUERIES[name](spark, folders[folder]))

    selected = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=EDGE_CASE_FOLDERS)
def built(request, spark, folders):
    data_dir = folders[request.param]
    return (
        data_dir,
        Build.open(spark, data_dir, None, AS_OF, DataTestMode.OFF).run_or_raise(),
    )


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(results, folders, name, folder):
    assert_tables_equal(
        results[name, folder].result(), run_sql(folders[folder], load_definition(name))
    )


@pytest.mark.parametrize("name", TABLES)
def test_built_table(built, name):
    data_dir, outcomes = built
    assert_tables_equal(outcomes[name].table, run_sql(data_dir, load_definition(name)))
