"""What was known about each caller when a call began."""

from factloom.plans import pairing
from tests.compare import assert_same


def test_call_context_against_sql(spark, sf_dir, duck):
    assert_same(pairing.pairing_call_context(spark, sf_dir), duck, pairing.PAIRING_CALL_CONTEXT_SQL)


def test_overlapping_holdings_are_one_spell(spark):
    rows = spark.sql("""select * from values ('c', 'p', date '2025-01-01', date '2025-02-01'), ('c', 'p', date '2025-01-10', date '2025-01-12'),
        ('c', 'p', date '2025-02-01', date '2025-03-01'), ('c', 'p', date '2025-04-01', date '2025-05-01'), ('c', 'p', date '2025-06-01', date '2025-05-01')
        as t(customer_id, product_id, date_subscribed, date_expire)""")
    found = sorted((str(r["held_from"]), str(r["held_until"])) for r in pairing.product_spells(rows).collect())
    assert found == [("2025-01-01", "2025-03-01"), ("2025-04-01", "2025-05-01")]
