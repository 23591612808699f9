"""Plan shape and laws: no Python in the hot path, no nested loops where an equality exists,
run windows reach the Parquet reader, credited totals are conserved."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from factloom.plans import attribution as at
from factloom.plans import contact_centre as cc


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_run_window_reaches_parquet(spark, sf_dir):
    df = cc.calls_rows(spark, sf_dir, start="2025-03-01", end="2025-04-01").df
    scan = [line for line in plan_text(df).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(call_start_epoch" in line for line in scan)


def test_disposition_join_uses_equality_keys(spark, sf_dir):
    text = plan_text(at.calls_any_disposition_code(spark, sf_dir))
    assert "_bucket" in text and ("SortMergeJoin" in text or "BroadcastHashJoin" in text
                                  or "ShuffledHashJoin" in text)


def test_outcome_credit_conserves_matched_total(spark, sf_dir):
    """Credited amounts sum to the outcomes that match a call; the rest are unattributed."""
    calls, outc = cc.calls_rows(spark, sf_dir), cc.outcomes_rows(spark, sf_dir)
    patch, _ = cc.blend_patch(cc.BLEND_OUTCOMES, calls, outc)
    credited = patch.agg(F.sum("sum_outcome_amount")).first()[0]
    unattributed = at.unattributed_outcomes(spark, sf_dir).agg(F.sum("sum_outcome_amount")).first()[0] or 0
    total = outc.df.agg(F.sum("sum_outcome_amount")).first()[0]
    assert credited + unattributed == total


def test_blends_keep_row_count_and_key(spark, sf_dir):
    enriched = cc.enriched_rows(spark, sf_dir).df
    calls = cc.calls_rows(spark, sf_dir).df
    assert enriched.count() == calls.count()
    assert enriched.select("call_id", "time_call_end").distinct().count() == calls.count()
