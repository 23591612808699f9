"""JSON recipes: validate them, read a directory of them, and run one.

A recipe is ``{recipe_type, target_fact, source_fact?, ingredients}``; its leaves
are Spark SQL fragments. Recipes are validated before anything runs, so an
unknown type, field or mode fails the whole run before any fact is written.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.fact import RUN_ID, Fact, FactSpec
from factloom.operators.blend_join import AT_TARGET, MAPPINGS, blend_join
from factloom.operators.blend_window import NEIGHBOUR_FIELDS, TEXT_FIELDS, blend_window
from factloom.operators.collect import collect_fact
from factloom.operators.rollup import chop_rollup
from factloom.operators.union import collect_union
from factloom.sources.store import FactStore, stamp

TOP = {"recipe_type", "target_fact", "source_fact", "ingredients"}
INGREDIENTS = {
    "collect_fact": {"expression_extract", "expression_extract_outer", "filter_conjunctions",
                     "incremental_update_on", "deduplication", "coarsening"},
    "collect_union": {"nested_union_all_list", "filter", "deduplicate"},
    "blend_join": {"conjunctions", "match_preferences", "matched_expressions",
                   "from_source_to_target_mapping", "at_target_choose_sources",
                   "target_collapse_aggregations"},
    "blend_window": {"window_expression_list"},
    "chop_rollup": {"source_fact", "entity", "date_expression", "date_alias", "expire_expression",
                    "expire_alias", "aggregations", "having_filter", "expression_extract", "filter"},
}
TARGET_FIELDS = {
    "collect_fact": {"id", "entity_and_dims", "date", "expire"},
    "collect_union": {"id", "entity", "date", "expire"},
    "chop_rollup": {"id", "entity", "date", "expire"},
}
NESTED = {
    "expression_extract": {"source_raw", "expression_list"},
    "expression_extract_outer": {"expression_list"},
    "deduplication": {"grouping_key", "preference"},
    "deduplicate": {"grouping_key", "preference"},
    "coarsening": {"entity_and_dims", "date_expression", "date_alias", "expire_expression",
                   "expire_alias", "aggregations"},
    "filter": {"conjunctions"},
}


EXPRESSION_ITEM = {"expression", "alias", "data_type"}
FILTER_ITEM = {"filter_expression"}
AGGREGATION_ITEMS = ({"expression", "alias", "data_type"}, {"apply", "column_list"},
                     {"apply", "cat_column", "val_list", "alias_prefix"})


class RecipeError(ValueError):
    """A recipe with an unknown type, field or mode."""


def _check_fields(where: str, obj, allowed: set[str]) -> None:
    if not isinstance(obj, dict):
        raise RecipeError(f"{where}: expected an object")
    unknown = set(obj) - allowed
    if unknown:
        raise RecipeError(f"{where}: unknown fields {sorted(unknown)}")


def validate(recipe: dict, name: str = "recipe") -> None:
    """Raise :class:`RecipeError` for unknown types, fields and modes."""
    _check_fields(name, recipe, TOP)
    kind = recipe.get("recipe_type")
    if kind not in INGREDIENTS:
        raise RecipeError(f"{name}: unknown recipe_type {kind!r}")
    ing = recipe.get("ingredients", {})
    _check_fields(f"{name}.ingredients", ing, INGREDIENTS[kind])
    for k, v in ing.items():
        if k in NESTED and isinstance(v, dict):
            _check_fields(f"{name}.ingredients.{k}", v, NESTED[k])
    target = recipe.get("target_fact")
    if kind in TARGET_FIELDS:
        _check_fields(f"{name}.target_fact", target, TARGET_FIELDS[kind])
        if "id" not in target:
            raise RecipeError(f"{name}: target_fact needs an id")
    elif not isinstance(target, str):
        raise RecipeError(f"{name}: target_fact must be a fact id")
    if kind == "blend_join":
        if not isinstance(recipe.get("source_fact"), str):
            raise RecipeError(f"{name}: blend_join needs a source_fact id")
        mapping = ing.get("from_source_to_target_mapping")
        if mapping is not None and mapping.lower() not in MAPPINGS:
            raise RecipeError(f"{name}: unknown from_source_to_target_mapping {mapping!r}")
        mode = ing.get("at_target_choose_sources")
        if mode is not None and mode.lower() not in AT_TARGET:
            raise RecipeError(f"{name}: unknown at_target_choose_sources {mode!r}")
        if (mapping or "").lower() == "best" and not ing.get("match_preferences"):
            raise RecipeError(f"{name}: mapping 'best' needs match_preferences")
        if (mode or "").lower() == "collapse" and not ing.get("target_collapse_aggregations"):
            raise RecipeError(f"{name}: 'collapse' needs target_collapse_aggregations")
    if kind == "blend_window":
        for entry in ing.get("window_expression_list", []):
            allowed = NEIGHBOUR_FIELDS if "function" in entry else TEXT_FIELDS
            _check_fields(f"{name}.window_expression_list[]", entry, allowed)
    if kind == "collect_fact":
        for agg in (ing.get("coarsening") or {}).get("aggregations", []) or []:
            if isinstance(agg, dict) and agg.get("apply") and agg["apply"].lower() not in ("arbitrary", "unpivot"):
                raise RecipeError(f"{name}: unknown aggregation apply {agg['apply']!r}")
    _check_items(name, kind, ing)
    if "recipe_type" not in recipe or "ingredients" not in recipe:
        raise RecipeError(f"{name}: recipe_type and ingredients are required")


def _items(where: str, items, allowed: set[str]) -> None:
    for i, item in enumerate(items or ()):
        if isinstance(item, str):
            continue
        _check_fields(f"{where}[{i}]", item, allowed)


def _aggregations(where: str, items) -> None:
    if isinstance(items, str):
        if items.strip().lower() != "arbitrary":
            raise RecipeError(f"{where}: unknown aggregations {items!r}")
        return
    for i, item in enumerate(items or ()):
        if not isinstance(item, dict) or not any(set(item) <= allowed for allowed in AGGREGATION_ITEMS):
            raise RecipeError(f"{where}[{i}]: unknown aggregation fields {sorted(item) if isinstance(item, dict) else item}")


def _check_items(name: str, kind: str, ing: dict) -> None:
    """Field checks for the items of every list ingredient."""
    for key in ("expression_extract", "expression_extract_outer"):
        _items(f"{name}.{key}.expression_list", (ing.get(key) or {}).get("expression_list"), EXPRESSION_ITEM)
    _items(f"{name}.matched_expressions", ing.get("matched_expressions"), {"expression", "alias"})
    _items(f"{name}.target_collapse_aggregations", ing.get("target_collapse_aggregations"), {"expression", "alias"})
    _items(f"{name}.having_filter", ing.get("having_filter"), FILTER_ITEM)
    _items(f"{name}.filter.conjunctions", (ing.get("filter") or {}).get("conjunctions"), FILTER_ITEM)
    if kind == "collect_fact" and ing.get("coarsening"):
        _aggregations(f"{name}.coarsening.aggregations", ing["coarsening"].get("aggregations", "arbitrary"))
    if kind == "chop_rollup":
        _items(f"{name}.aggregations", ing.get("aggregations"), EXPRESSION_ITEM)
    for i, branch in enumerate(ing.get("nested_union_all_list") or ()):
        _check_fields(f"{name}.nested_union_all_list[{i}]", branch, {"source_fact", "expression_list"})
        _items(f"{name}.nested_union_all_list[{i}].expression_list", branch.get("expression_list"), EXPRESSION_ITEM)


@dataclass
class RunContext:
    """What every recipe of one run shares: the store, raw tables, run id and window.

    ``full`` drops the restriction to what this run loaded; ``row_ids`` gives collected rows a row id.
    """

    store: FactStore
    tables: Callable[[str], DataFrame]
    run_id: int = 1
    start: str | None = None
    end: str | None = None
    full: bool = False
    row_ids: bool = False
    written: list[str] = field(default_factory=list)


def _filters(items) -> list[str]:
    return [i["filter_expression"] if isinstance(i, dict) else i for i in items or ()]


def run_recipe(recipe: dict, ctx: RunContext) -> Fact:
    """Run one validated recipe and return the stored fact it wrote."""
    validate(recipe)
    kind, ing, target = recipe["recipe_type"], recipe["ingredients"], recipe["target_fact"]
    store, run_id = ctx.store, ctx.run_id
    if kind == "collect_fact":
        spec = FactSpec.of(target["id"], target["entity_and_dims"], target["date"], target.get("expire"))
        extract = ing["expression_extract"]
        fact = collect_fact(
            ctx.tables(extract["source_raw"]), spec, extract["expression_list"],
            (ing.get("expression_extract_outer") or {}).get("expression_list", ()),
            ing.get("filter_conjunctions", ()), ing.get("incremental_update_on"),
            ctx.start, ctx.end, ing.get("deduplication"), ing.get("coarsening"))
        out = store.upsert(fact, run_id, row_ids=ctx.row_ids)
    elif kind == "collect_union":
        spec = FactSpec.of(target["id"], target["entity"], target["date"], target.get("expire"))
        branches = [(store.read(b["source_fact"]) if ctx.full else store.read_written(b["source_fact"], run_id),
                     b["expression_list"]) for b in ing["nested_union_all_list"]]
        fact = collect_union(branches, spec, _filters((ing.get("filter") or {}).get("conjunctions")),
                             ing.get("deduplicate"), run_id, ctx.full)
        out = store.upsert(fact, run_id)
    elif kind == "blend_join":
        patch, cols = blend_rows(recipe, ctx)
        out = store.patch(target, patch, cols, run_id)
    elif kind == "blend_window":
        fact = blend_window(store.read(target), ing["window_expression_list"])
        out = store.replace(fact, run_id, [e["alias"].strip() for e in ing["window_expression_list"]])
    elif kind == "chop_rollup":
        fact = rollup_rows(recipe, store, run_id, ctx.full)
        out = store.upsert(fact, run_id)
    else:
        raise RecipeError(f"unknown recipe_type {kind!r}")
    ctx.written.append(out.id)
    return out


def blend_rows(recipe: dict, ctx: RunContext) -> tuple[DataFrame, list[str]]:
    """The patch that a blend_join recipe would write in this run, and its columns, without writing it."""
    store, run_id, ing, target = ctx.store, ctx.run_id, recipe["ingredients"], recipe["target_fact"]
    source = recipe["source_fact"]
    # Where every source row is of this run, every match is one of this run.
    full = ctx.full or store.runs(source) <= {run_id}
    t, s = (store.read(target), store.read(source)) if full else store.read_matches(target, source, [run_id], ing["conjunctions"])
    return blend_join(
        t, s, ing["conjunctions"], ing.get("match_preferences", ()), ing.get("matched_expressions", ()),
        ing.get("from_source_to_target_mapping"), ing.get("at_target_choose_sources"),
        ing.get("target_collapse_aggregations", ()), run_id, full)


def collect_rows(recipe: dict, tables: Callable[[str], DataFrame], run_id: int | None = 1,
                 start: str | None = None, end: str | None = None) -> Fact:
    """The stamped rows a collect_fact recipe would upsert, without writing them."""
    validate(recipe)
    if recipe["recipe_type"] != "collect_fact":
        raise RecipeError("collect_rows takes a collect_fact recipe")
    ing, target = recipe["ingredients"], recipe["target_fact"]
    spec = FactSpec.of(target["id"], target["entity_and_dims"], target["date"], target.get("expire"))
    extract = ing["expression_extract"]
    fact = collect_fact(
        tables(extract["source_raw"]), spec, extract["expression_list"],
        (ing.get("expression_extract_outer") or {}).get("expression_list", ()),
        ing.get("filter_conjunctions", ()), ing.get("incremental_update_on"), start, end,
        ing.get("deduplication"), ing.get("coarsening"))
    return fact.with_df(stamp(fact.df, run_id), fact.unique_on)


def rollup_rows(recipe: dict, store: FactStore, run_id: int, full: bool = False) -> Fact:
    """The rows a chop_rollup recipe would upsert in this run, without writing them."""
    ing, target = recipe["ingredients"], recipe["target_fact"]
    spec = FactSpec.of(target["id"], ing["entity"], (ing.get("date_alias") or target["date"]),
                       ing.get("expire_alias"))
    source = store.read(ing["source_fact"]) if full else store.read_groups(
        ing["source_fact"], store.partition_spans(ing["source_fact"], run_id), ing["date_expression"])
    return chop_rollup(source, spec, ing["entity"], ing["date_expression"],
                       ing.get("date_alias"), ing["aggregations"], ing.get("expire_expression"),
                       ing.get("expire_alias"), ing.get("having_filter", ()),
                       (ing.get("expression_extract") or {}).get("expression_list", ()),
                       (ing.get("filter") or {}).get("conjunctions", ()), run_id, full)


def fact_id_of(recipe: dict) -> str:
    t = recipe["target_fact"]
    return t if isinstance(t, str) else t["id"]


def load_directory(directory: str) -> list[tuple[str, dict]]:
    """Every ``*.json`` recipe of a directory, in file-name order, validated."""
    names = sorted(n for n in os.listdir(directory) if n.endswith(".json"))
    recipes = []
    for n in names:
        with open(os.path.join(directory, n), encoding="utf-8") as fh:
            recipe = json.load(fh)
        validate(recipe, n)
        recipes.append((n, recipe))
    return recipes


def fact_report(store: FactStore, fact_ids: list[str]) -> DataFrame:
    parts = [store.read(f).df.agg(F.lit(f).alias("fact_id"), F.count(F.lit(1)).alias("record_count"),
                                  F.max(RUN_ID).alias("max_run_id")) for f in fact_ids]
    return reduce(lambda a, b: a.unionByName(b), parts)


def packaged(name: str) -> str:
    """Folder of a recipe set shipped with the library."""
    return os.path.join(os.path.dirname(__file__), "recipes", name)


def load_packaged(name: str, file: str) -> dict:
    with open(os.path.join(packaged(name), file), encoding="utf-8") as fh:
        recipe = json.load(fh)
    validate(recipe, file)
    return recipe
