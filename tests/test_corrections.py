"""Corrected calls replace their old rows wherever those are stored, and the old rows stay readable as history."""

from pyspark.sql import functions as F

from factloom.plans import corrections as co
from factloom.sources.raw import read_raw
from tests.compare import assert_same
from tests.conftest import oracle


def test_versions_and_current_rows(spark, small_dir):
    duck, store = oracle(small_dir), co.load_history(spark, small_dir)
    assert_same(co.call_versions(store), duck, co.CALLS_FACT_VERSIONS_SQL)
    for day in ("2025-02-03", "2025-05-20"):
        assert_same(co.calls_as_of(store, day), duck, f"select * from ({co.CALLS_FACT_VERSIONS_SQL}) where valid_from <= '{day}' and (valid_to is null or valid_to > '{day}')")
    before = sorted(map(str, store.read(co.CALLS).df.collect()))
    raw = read_raw(spark, small_dir, "calltable")
    last = raw.agg(F.max(F.to_date("loaded_at"))).first()[0]
    co.load_landed(store, raw.where(F.to_date("loaded_at") == F.lit(last)))
    assert sorted(map(str, store.read(co.CALLS).df.collect())) == before
    assert_same(co.call_versions(store), duck, co.CALLS_FACT_VERSIONS_SQL)


def test_a_moved_call_leaves_its_old_folder(spark):
    """Records made up for the test: the only call of a day is corrected to end on the next one."""
    store = co.cc.new_store(spark, "moved")
    def landed(day, seconds):
        return spark.sql(f"select 'c1' as call_id, unix_seconds(timestamp '2025-01-05 23:50:00') as call_start_epoch, {seconds} as call_duration, "
                         f"'c' as customer_id, 'a' as agent_id, timestamp '{day}' as loaded_at")
    co.load_landed(store, landed("2025-01-06", 60))
    co.load_landed(store, landed("2025-01-09", 1200))
    assert [r["num_duration_seconds"] for r in store.read(co.CALLS).df.collect()] == [1200]
    assert [(r["num_duration_seconds"], str(r["valid_to"])) for r in store.read(co.REPLACED).df.collect()] == [(60, "2025-01-09")]
