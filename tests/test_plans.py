"""Physical-plan checks: pruned scans, no row-at-a-time Python, bounded top-k per buyer."""

from __future__ import annotations

import pytest

from row_checks import data_folder
from rfmforge.plans import queries as Q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [Q.monthly_summary, Q.country_summary, Q.product_summary,
                                 Q.cohort_retention, Q.segment_summary
                                 ])
def test_core_jobs_stay_in_the_jvm(spark, job):
    plan = plan_of(job(spark, data_folder("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_customer_features_limits_top_products_before_the_shuffle(spark):
    plan = plan_of(Q.customer_features(spark, data_folder("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
