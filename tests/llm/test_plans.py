"""Check that the licence scan and mixing query plans use only native Spark SQL operators."""

from __future__ import annotations

import re

import pytest

from petrilake.llm.queries import document_licenses, document_sampling_rates
from tests.support import plan_of


@pytest.mark.parametrize("query", [document_licenses, document_sampling_rates])
def test_plans_have_no_python_udfs_or_cross_joins(spark, datasets, stored_plans, query):
    result = query(spark, datasets["tiny"])
    assert stored_plans
    for plan in [*stored_plans, plan_of(result)]:
        assert not re.search("EvalPython|InArrow|InPandas", plan), plan
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan), plan
