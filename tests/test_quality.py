"""Landing-quality checks against their expected-result SQL, plus laws that have no SQL form."""

import pytest
from pyspark.sql import functions as F

from factloom.functions.scalar import PLAIN_DECIMAL
from factloom.plans import contact_centre as cc
from factloom.sources.raw import read_raw
from factloom.plans import quality as q
from tests.compare import assert_same

CASES = [
    (q.calltable_quality_profile, q.CALLTABLE_QUALITY_PROFILE_SQL),
    (q.quarantine_invalid_outcomes, q.QUARANTINE_INVALID_OUTCOMES_SQL),
    (q.agent_id_spellings, q.AGENT_ID_SPELLINGS_SQL),
    (q.check_unique_call_id, q.CHECK_UNIQUE_CALL_ID_SQL),
    (q.check_not_null_agent, q.CHECK_NOT_NULL_AGENT_SQL),
    (q.calls_key_violations, q.CALLS_KEY_VIOLATIONS_SQL),
    (q.late_windows_to_rerun, q.LATE_WINDOWS_TO_RERUN_SQL),
    (q.adhoc_extract_calls, q.ADHOC_EXTRACT_CALLS_SQL),
    (q.calls_business_hours_udf, q.CALLS_BUSINESS_HOURS_UDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_preview_rows_come_from_the_table(spark, sf_dir):
    preview = q.preview_calltable(spark, sf_dir)
    assert preview.count() == 100
    raw = read_raw(spark, sf_dir, "calltable")
    assert preview.exceptAll(raw).count() == 0


def test_row_ids_unique_and_rows_unchanged(spark, sf_dir):
    ids = q.calls_row_ids(spark, sf_dir)
    assert ids.where("row_id is null").count() == 0
    assert ids.select("row_id").distinct().count() == ids.count()
    assert ids.drop("row_id").exceptAll(cc.calls_rows(spark, sf_dir).df).count() == 0


def test_quarantine_partitions_outcomes(spark, sf_dir):
    raw = read_raw(spark, sf_dir, "outcomes")
    bad = q.quarantine_invalid_outcomes(spark, sf_dir)
    kept = raw.where(F.trim("customer_id").isNotNull()
                     & F.trim("outcome_code").rlike(PLAIN_DECIMAL)
                     & (F.expr("try_cast(trim(outcome_code) as decimal(38,10))") > 0))
    assert bad.count() + kept.count() == raw.count()
