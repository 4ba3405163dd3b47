"""Test queries against their reference SQL on the sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse.analytics import queries_sql as analytics_sql
from reelhouse.cli import QUERIES
from reelhouse.models import queries_sql as models_sql
from reelhouse.plans import queries_sql as plans_sql
from reelhouse.plans.daily import JobsFailed
from reelhouse.sources.archive import DATASETS
from reelhouse.streaming import queries_sql as streaming_sql
from tests.builders import land
from tests.compare import assert_matches_sql
from tests.odd_archive import write_edge_case_archive

SQL = {
    name: getattr(module, name.upper())
    for module in (plans_sql, analytics_sql, streaming_sql, models_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
# These queries have no unique correct result; test_estimates.py checks their guarantees instead.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_list_reach",
    "approx_most_listed",
    "approx_popularity_quantiles",
    "genre_fill",
    "movie_segments",
    "pending_detail_batches",
    "popularity_forecast",
    "revenue_estimate",
    "watchlist_recommend",
}


@pytest.fixture(scope="module")
def archives(data_root, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_archive(edge_case_dir)
    for dataset in DATASETS:
        land(empty_dir, dataset, [])
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def checks(request, spark, archives):
    """Run the selected query checks concurrently, since a single check leaves most cores idle."""

    def check_query(name: str, archive: str) -> None:
        result_df = QUERIES[name](spark, archives[archive])
        if name in SQL:
            assert_matches_sql(result_df, SQL[name], archives[archive])
        else:
            rows = result_df.collect()
            assert archive != "empty" or not rows

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_only_exempt_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL.keys() == QUERIES_WITHOUT_REFERENCE_SQL


@pytest.mark.parametrize("archive", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, archive):
    if (name, archive) == ("all_jobs_daily_run", "empty"):
        with pytest.raises(JobsFailed, match=r"failed \['bronze_id_export'\]"):
            checks[name, archive].result()
    else:
        checks[name, archive].result()
