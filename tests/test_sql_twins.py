"""Every query expressible in SQL must return exactly the same rows as its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadtrail.plans import all_plans, load_equivalent_sql
from tests.comparison import assert_matches_sql

PLANS = {name: plan for name, plan in all_plans().items() if load_equivalent_sql(name)}


@pytest.fixture(scope="module")
def comparisons(request, case):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    spark, data_dir = case

    def compare(name):
        assert_matches_sql(
            PLANS[name](spark, data_dir), data_dir, load_equivalent_sql(name)
        )

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
