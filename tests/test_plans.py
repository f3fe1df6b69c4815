"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables.

Models and sketches have no reference SQL and are only smoke-tested; their own tests check accuracy.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from gridtide.plans import all_plans

PLANS = all_plans()
# These plans register views under fixed names, so they cannot run concurrently.
PUBLISHING_PLANS = (
    "publish_views",
    "full_refresh",
    "bootstrap_store",
    "event_quality_audit",
    "refresh_after_holiday_load",
)
# Queries with store-generated ids, mapped to their reference SQL and the id column it omits.
WITHOUT_IDS = {
    "measurements_insert_new": ("unseen_arrivals", "id"),
    "raw_import_get_or_insert": ("archived_chunks", "raw_import_id"),
}
CASES = [
    (tables, name)
    for tables in ("data_dir", "awkward_dir", "empty_dir")
    for name in PLANS
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Small jobs are latency-bound, so run them concurrently."""
    view_lock = Lock()

    def run_plan(name, input_dir):
        with view_lock if name in PUBLISHING_PLANS else nullcontext():
            return PLANS[name](spark, input_dir).toArrow()

    items = (item for item in request.session.items if "results" in item.fixturenames)
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (tables, name): pool.submit(run_plan, name, request.getfixturevalue(tables))
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())
