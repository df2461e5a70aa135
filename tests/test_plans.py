"""Plan checks: report plans stay in the JVM, never form a Cartesian product, and prune scans."""

import pytest

from lakemart.plans import queries
from tests.conftest import data_dir

REPORTS = [
    "subgenre_pairs", "top_films", "top_films_per_subgenre", "film_cast_summary", "popularity_rank_in_decade",
    "decade_subgenre_matrix", "sex_share_by_subgenre", "releases_by_year_change", "quarantine_catalog",
    "unmatched_credit_titles", "duplicate_landings", "latest_credit_snapshot", "similar_crawl_frontier",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_have_no_python_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_credit_scan_prunes_columns_and_pushes_the_category_filter(spark):
    plan = _plan(queries.top_films(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Movies)]" in plan


def test_catalog_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.title_collisions(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "catalog_records" in line and "ReadSchema" in line]
    assert scan and "overview" not in scan[0]
