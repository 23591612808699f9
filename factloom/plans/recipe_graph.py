"""Recipes in the order that their facts require, with the blends onto one fact written together.

A fact is made before anything reads it, and all blends onto it are done before another fact is made
or blended from it. The order follows from what the recipes read and write, whatever their files are
called or how they are listed. A directory can also be run in file-name order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.fact import Fact
from factloom.operators.blend_window import blend_window
from factloom.plans.recipes import RecipeError, RunContext, blend_rows, fact_id_of, fact_report, load_directory, run_recipe, validate
from factloom.sources.store import evolve_to

BLENDS = ("blend_join", "blend_window")


def sources_of(recipe: dict) -> set[str]:
    """The facts that a recipe reads, apart from the one it blends onto."""
    ing = recipe["ingredients"]
    named = [recipe.get("source_fact"), ing.get("source_fact"), *(b["source_fact"] for b in ing.get("nested_union_all_list", ()))]
    return {f for f in named if f}


def order_recipes(recipes: Iterable[dict], stored: Callable[[str], bool] = lambda fact: False) -> list[tuple[list[dict], list[dict]]]:
    """For each fact in turn, the recipes that make it and those that blend onto it.

    Fails for circular recipes, and for recipes that need a fact which is neither ``stored`` nor made.
    """
    recipes = sorted(recipes, key=lambda r: json.dumps(r, sort_keys=True))
    for r in recipes:
        validate(r)
    made = {fact_id_of(r) for r in recipes if r["recipe_type"] not in BLENDS}
    needed = {fact: set().union(*(sources_of(r) for r in recipes if fact_id_of(r) == fact)) for fact in sorted({fact_id_of(r) for r in recipes})}
    missing = sorted(f for f in {*needed, *set().union(*needed.values())} if f not in made and not stored(f))
    if missing:
        raise RecipeError(f"facts that are neither stored nor made: {missing}")
    found = []
    while needed:
        ready = [fact for fact, sources in needed.items() if not sources & needed.keys()]
        if not ready:
            raise RecipeError(f"circular recipes: {sorted(needed)} wait for each other")
        for fact in ready:
            del needed[fact]
            mine = [r for r in recipes if fact_id_of(r) == fact]
            found.append(([r for r in mine if r["recipe_type"] not in BLENDS], [r for r in mine if r["recipe_type"] in BLENDS]))
    return found


def blended_columns(recipe: dict) -> set[str]:
    """The columns that a blend writes."""
    ing = recipe["ingredients"]
    items = ing.get("window_expression_list") or ing.get("target_collapse_aggregations") or ing.get("matched_expressions", ())
    return {((i if isinstance(i, str) else i.get("alias") or i["expression"]).strip()).split(".")[-1] for i in items}


def _in_turn(blends: list[dict]) -> list[list[dict]]:
    """Blends in groups that don't read each other's columns, those that are read first."""
    waiting, groups = list(blends), []
    words = {id(r): set(re.findall(r"\w+", " ".join(_target_texts(r)))) for r in blends}
    while waiting:
        free = [r for r in waiting if not any(blended_columns(o) & words[id(r)] for o in waiting if o is not r)]
        if not free:
            raise RecipeError(f"blends onto {fact_id_of(waiting[0])!r} read each other's columns")
        groups.append(free)
        waiting = [r for r in waiting if r not in free]
    return groups


def independent(blends: list[dict]) -> bool:
    """Whether no blend reads or writes a column that another one writes."""
    written = [blended_columns(r) for r in blends]
    read = [set(re.findall(r"\w+", " ".join(_target_texts(r)))) for r in blends]
    return not any(written[i] & (read[j] | written[j]) for i in range(len(blends)) for j in range(len(blends)) if i != j)


def _target_texts(recipe: dict) -> list[str]:
    """What a blend reads of the fact that it blends onto."""
    ing = recipe["ingredients"]
    if recipe["recipe_type"] == "blend_window":
        return [str(v) for e in ing["window_expression_list"] for k, v in e.items() if k not in ("alias", "data_type", "function")]
    texts = [*ing["conjunctions"], *ing.get("match_preferences", ()), *(m if isinstance(m, str) else m["expression"] for m in ing.get("matched_expressions", ()))]
    return [m for t in texts for m in re.findall(r"\bt\.(\w+)", str(t))]


def blend_together(blends: list[dict], ctx: RunContext) -> Fact:
    """Apply blends that don't read each other's columns to their fact, and write it once.

    Only where a window column is among them, as that rewrites the whole fact; joins alone write the
    days that they match.
    """
    windows = [r for r in blends if r["recipe_type"] == "blend_window"]
    if not windows or len(blends) == 1:
        return [run_recipe(r, ctx) for r in blends][-1]
    fact_id = fact_id_of(blends[0])
    stored = ctx.store.read(fact_id)
    entries = [e for r in windows for e in r["ingredients"]["window_expression_list"]]
    out: DataFrame = blend_window(stored, entries).df
    changed = {e["alias"].strip() for e in entries}
    for number, recipe in enumerate(r for r in blends if r["recipe_type"] == "blend_join"):
        patch, cols = blend_rows(recipe, ctx)
        patch = evolve_to(stored.df.schema, patch, cols).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(stored.key)],
                                                                F.struct(*cols).alias(f"_patch{number}"))
        matches = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(stored.key)]
        new = F.col(f"_patch{number}")
        out = out.join(patch, matches, "left").withColumns({
            c: F.when(new.isNotNull(), new[c]).otherwise(F.col(c)) if c in out.columns else new[c] for c in cols}).drop(
            f"_patch{number}", *[f"_k{i}" for i in range(len(stored.key))])
        changed |= set(cols)
    written = ctx.store.replace(stored.with_df(out), ctx.run_id, changed)
    ctx.written.append(fact_id)
    return written


def run_by_dependency(recipes: Iterable[dict], ctx: RunContext) -> RunContext:
    """Run recipes in the order that their facts require; nothing is written if they can't be ordered."""
    plan = [(makers, _in_turn(blends)) for makers, blends in order_recipes(recipes, ctx.store.exists)]
    for makers, groups in plan:
        for recipe in makers:
            run_recipe(recipe, ctx)
        for blends in groups:
            blend_together(blends, ctx)
    return ctx


def run_directory(spark: SparkSession, directory: str, ctx: RunContext) -> DataFrame:
    """Run all recipes of ``directory`` in file-name order; report each fact written.

    Blends onto one fact that follow each other and don't read each other's columns are written together.
    Returns ``(fact_id, record_count, max_run_id)`` per fact, computed from the
    stored facts (one small aggregate per fact).
    """
    for (kind, _), group in groupby([r for _, r in load_directory(directory)], lambda r: (r["recipe_type"] in BLENDS, fact_id_of(r))):
        recipes = list(group)
        if kind and independent(recipes):
            blend_together(recipes, ctx)
        else:
            for recipe in recipes:
                run_recipe(recipe, ctx)
    return fact_report(ctx.store, list(dict.fromkeys(ctx.written)))
