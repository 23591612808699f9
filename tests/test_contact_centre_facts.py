"""The contact-centre facts and the whole enrichment run against their expected-result SQL."""

from factloom.plans import contact_centre as cc
from tests.compare import assert_same


def test_calls_fact(spark, sf_dir, duck):
    assert_same(cc.calls_fact(spark, sf_dir), duck, cc.CALLS_FACT_SQL)


def test_dispositions_fact(spark, sf_dir, duck):
    assert_same(cc.dispositions_fact(spark, sf_dir), duck, cc.DISPOSITIONS_FACT_SQL)


def test_outcomes_fact(spark, sf_dir, duck):
    assert_same(cc.outcomes_fact(spark, sf_dir), duck, cc.OUTCOMES_FACT_SQL)


def test_crm_fact(spark, sf_dir, duck):
    assert_same(cc.crm_fact(spark, sf_dir), duck, cc.CRM_FACT_SQL)


def test_enriched_calls_flow(spark, sf_dir, duck):
    assert_same(cc.enriched_calls_flow(spark, sf_dir), duck, cc.ENRICHED_CALLS_SQL)


def test_agent_daily_flow(spark, sf_dir, duck):
    assert_same(cc.agent_daily_flow(spark, sf_dir), duck, cc.AGENT_DAILY_SQL)
