"""The account of a load against its expected-result SQL."""

from factloom.plans.reconciliation import LOAD_RECONCILIATION_SQL, load_reconciliation
from tests.compare import assert_same


def test_every_raw_row_is_accounted_for(spark, sf_dir, duck):
    account = load_reconciliation(spark, sf_dir)
    assert_same(account, duck, LOAD_RECONCILIATION_SQL)
    assert account.count() == account.where("raw_rows = no_id_rows + rule_rows + merged_rows + fact_rows and least(no_id_rows, rule_rows, merged_rows) >= 0").count() == 5
