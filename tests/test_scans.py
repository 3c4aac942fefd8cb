"""Tests for how many times a job scans the history table, including planning scans."""

import pytest

from tests.comparison import get_physical_plan
from tillcast.queries import preparation, profiling


def capture_physical_plans(spark, job):
    """Run ``job`` and return the final physical plan of each Spark query it executes."""

    def get_plans_by_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        executions = (recent.apply(i) for i in range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_max_id = max(get_plans_by_id(), default=-1)
    job()
    return [
        plan for exec_id, plan in get_plans_by_id().items() if exec_id > previous_max_id
    ]


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (preparation.prepare_training_features, 2),
        (preparation.save_holdout_split, 3),
        (preparation.encode_default_recipe, 2),
        (profiling.describe_columns, 1),
    ],
)
def test_history_scan_count(spark, data_dir, query, passes):
    plans = capture_physical_plans(spark, lambda: query(spark, data_dir).toArrow())
    assert sum("store_days.parquet" in plan for plan in plans) == passes
    assert sum("lag(" in plan for plan in plans) <= 1


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_measure_quantiles,
        profiling.approx_reporting_counts,
        profiling.approx_frequent_values,
    ],
)
def test_sketches_do_not_coalesce_input_partitions(spark, data_dir, query):
    assert "Coalesce" not in get_physical_plan(query(spark, data_dir))
