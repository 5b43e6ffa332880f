import pytest

from martforge import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["star_summary", "fct_sales", "customer_totals", "core_orders",
                                  "check_storage_types", "feed_profile"])
def test_plans_stay_in_the_jvm(spark, small, name):
    plan = _plan(getattr(q, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(q.check_primary_key(spark, small))
    assert "ReadSchema" in plan
    plan = _plan(q.row_counts(spark, small))
    assert "product_name" not in plan.split("ReadSchema")[1][:400]
