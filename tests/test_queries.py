"""Tests comparing catalog queries with brute-force SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from hinterland.queries.catalog import Query, all_queries
from tests.awkward_world import write_tables
from tests.expected import EXPECTED_SQL
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, run_sql, settings

# These queries have approximate results or no single correct answer, so they have dedicated tests.
QUERIES_WITHOUT_SQL = {
    "catchment_outlines",
    "learn_city_sections",
    "learn_hub_sites",
    "learn_missing_population",
    "match_places_across_scripts",
}
CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module", params=["ordinary", "awkward", "large_scale", "empty"])
def world(request, spark, tmp_path_factory) -> tuple[str, dict[Query, Future]]:
    """Run the selected queries concurrently and return the data directory and result futures."""
    if request.param == "empty":
        data_dir = tmp_path_factory.mktemp("empty")
        write_tables(data_dir, {})
    else:
        is_ordinary = request.param == "ordinary"
        data_dir = request.getfixturevalue(
            "data_folder" if is_ordinary else "awkward_folder"
        )

    @inheritable_thread_target(spark)
    def run_query(query: Query):
        return query(spark, str(data_dir)).toArrow()

    test_cases = (
        item for item in request.session.items if "world" in item.fixturenames
    )
    selected_queries = dict.fromkeys(
        case.callspec.params["query"] for case in test_cases
    )
    overrides = LARGE_SCALE_SETTINGS if request.param == "large_scale" else {}
    with settings(spark, overrides), ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        return str(data_dir), {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(world, query):
    data_dir, futures = world
    assert_same_rows(futures[query].result(), run_sql(EXPECTED_SQL[query], data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, tmp_path, name
):
    write_tables(tmp_path, {})
    assert all_queries()[name](spark, str(tmp_path)).collect() == []
