"""Credit rules and lookups onto calls against their expected-result SQL."""

import pytest

from factloom.plans import attribution as at
from factloom.plans import contact_centre as cc
from tests.compare import assert_same

CASES = [
    (at.disposition_call_assignment, at.DISPOSITION_CALL_ASSIGNMENT_SQL),
    (at.outcome_call_assignment, at.OUTCOME_CALL_ASSIGNMENT_SQL),
    (at.unmatched_dispositions, at.UNMATCHED_DISPOSITIONS_SQL),
    (at.unattributed_outcomes, at.UNATTRIBUTED_OUTCOMES_SQL),
    (at.calls_any_disposition_code, at.CALLS_ANY_DISPOSITION_CODE_SQL),
    (at.calls_single_best_disposition, at.CALLS_SINGLE_BEST_DISPOSITION_SQL),
    (at.outcomes_to_all_recent_calls, at.OUTCOMES_TO_ALL_RECENT_CALLS_SQL),
    (at.crm_asof_calls, at.CRM_ASOF_CALLS_SQL),
    (at.calls_with_month_crm, at.CALLS_WITH_MONTH_CRM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lazy_attribution(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


STORED = [
    (at.blend_agent_prev_next_call, at.BLEND_NEIGHBOURS_SQL),
    (at.blend_dispositions_into_calls, at.BLEND_DISPOSITIONS_SQL),
    (at.blend_outcomes_into_calls, at.BLEND_OUTCOMES_SQL),
    (at.rollup_agent_daily_calls, cc.AGENT_DAILY_SQL),
    (cc.recipe_directory_report, cc.RECIPE_DIRECTORY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_blends(spark, small_dir, job, sql):
    from tests.conftest import oracle
    assert_same(job(spark, small_dir), oracle(small_dir), sql)


def test_disposition_credit_law(spark, sf_dir):
    """Grouping the assignment by call reproduces the blended flags and times."""
    from pyspark.sql import functions as F
    a = at.disposition_call_assignment(spark, sf_dir).where("call_id is not null")
    by_call = a.groupBy("call_id").agg(F.max("flg_k_disp_made").alias("k"),
                                       F.min("time_disposition_made").alias("first"))
    enriched = cc.enriched_rows(spark, sf_dir).df.where("time_first_disposition_made is not null")
    joined = enriched.join(by_call, "call_id", "full")
    assert joined.where("k is null or flg_k_disp_made is null or k != flg_k_disp_made "
                        "or first != time_first_disposition_made").count() == 0
