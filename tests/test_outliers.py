"""Merchants' outliers are found without holding the sorts of all steps in one task."""

from __future__ import annotations

from ordermill.plans.metrics import order_amount_outliers


def test_the_last_step_sorts_stored_amounts_only(spark, sf001):
    plan = order_amount_outliers(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "order_docs" not in plan and "Window" not in plan and "Aggregate" not in plan
