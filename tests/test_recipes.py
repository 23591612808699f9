"""Recipe validation: unknown types, fields and modes fail a run before anything is written."""

from __future__ import annotations

import copy
import json
import os
import random
import tempfile

import pytest

from factloom.plans import contact_centre as cc
from factloom.plans.recipe_graph import independent, order_recipes, run_directory
from factloom.plans.recipes import RecipeError, RunContext, fact_id_of, load_directory, load_packaged, packaged, validate
from factloom.session import fresh_folder
from factloom.sources.raw import RawTables
from factloom.sources.store import FactStore
from tests.compare import assert_same
from tests.conftest import oracle


def test_packaged_recipes_are_valid():
    assert [n for n, _ in load_directory(packaged(cc.RECIPES))] == sorted(os.listdir(packaged(cc.RECIPES)))


@pytest.mark.parametrize("change", [
    lambda r: r.update(recipe_type="chop_state"),
    lambda r: r["ingredients"].update(stray=1),
    lambda r: r["ingredients"].update(from_source_to_target_mapping="nearest"),
    lambda r: r["ingredients"].update(at_target_choose_sources="average"),
    lambda r: r["ingredients"]["matched_expressions"][0].update(colour="red"),
    lambda r: r.update(target_fact={"id": "calls"}),
])
def test_bad_blend_recipes_rejected(change):
    recipe = copy.deepcopy(load_packaged(cc.RECIPES, cc.BLEND_DISPOSITIONS))
    change(recipe)
    with pytest.raises((RecipeError, ValueError)):
        validate(recipe)


def test_unknown_aggregation_apply_rejected():
    recipe = copy.deepcopy(load_packaged(cc.RECIPES, cc.DISPOSITIONS))
    recipe["ingredients"]["coarsening"]["aggregations"].append({"apply": "pivot_wider", "column_list": "x"})
    with pytest.raises(RecipeError):
        validate(recipe)


def test_bad_recipe_fails_directory_before_any_write(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(packaged(cc.RECIPES)):
        with open(os.path.join(packaged(cc.RECIPES), name)) as src, open(os.path.join(folder, name), "w") as dst:
            dst.write(src.read())
    bad = load_packaged(cc.RECIPES, cc.ROLLUP_AGENT)
    bad["ingredients"]["aggregations"][0]["colour"] = "red"
    with open(os.path.join(folder, "09_bad.json"), "w") as fh:
        json.dump(bad, fh)
    store = FactStore(spark, fresh_folder(spark, "bad-dir"))
    with pytest.raises(ValueError):
        run_directory(spark, folder, RunContext(store, RawTables(spark, small_dir), 1))
    assert not store.exists("calls")


def test_recipes_are_ordered_by_their_facts():
    recipes = [r for _, r in load_directory(packaged(cc.RECIPES))]
    random.Random(1).shuffle(recipes)
    order = [(fact_id_of((makers or blends)[0]), len(blends)) for makers, blends in order_recipes(recipes)]
    assert [f for f, _ in order][-2:] == ["calls", "agent_calls"] and dict(order)["calls"] == 3
    assert order == [(fact_id_of((m or b)[0]), len(b)) for m, b in order_recipes(reversed(recipes))]


def test_circular_recipes_and_missing_facts_are_refused():
    recipes = [r for _, r in load_directory(packaged(cc.RECIPES))]
    with pytest.raises(RecipeError, match="neither stored nor made"):
        order_recipes([r for r in recipes if fact_id_of(r) != "outcomes"])
    back = copy.deepcopy(load_packaged(cc.RECIPES, cc.BLEND_OUTCOMES))
    back["target_fact"], back["source_fact"] = "outcomes", "calls"
    with pytest.raises(RecipeError, match="circular"):
        order_recipes([*recipes, back])


def test_whole_run_from_unordered_recipes(spark, small_dir):
    assert_same(cc.agent_outcomes_flow(spark, small_dir), oracle(small_dir), cc.AGENT_OUTCOMES_SQL)


def test_blends_of_a_directory_are_written_together(spark, small_dir, monkeypatch):
    """The calls are written when they are collected, and once more with all three blends."""
    written = []
    write = FactStore._write_days
    monkeypatch.setattr(FactStore, "_write_days", lambda self, spec, df: (written.append(spec.id), write(self, spec, df))[1])
    run_directory(spark, packaged(cc.RECIPES), RunContext(FactStore(spark, fresh_folder(spark, "facts")), RawTables(spark, small_dir), 1))
    assert written == ["calls", "dispositions", "outcomes", "crm", "calls", "agent_calls"]


def test_blends_that_read_each_other_are_not_independent():
    window, join = load_packaged(cc.RECIPES, cc.NEIGHBOURS), load_packaged(cc.RECIPES, cc.BLEND_OUTCOMES)
    assert independent([window, join])
    reader = copy.deepcopy(window)
    reader["ingredients"]["window_expression_list"] = [{"expression": "max(sum_outcome_amount) over (partition by agent_id)", "alias": "top_amount"}]
    assert not independent([join, reader])
    assert not independent([join, join])
