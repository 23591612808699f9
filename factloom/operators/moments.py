"""Time predicates of a join, read from their text: what they compare, and which days can match.

Blend recipes state their matches as SQL text over a source ``s`` and a target ``t``. Where a
predicate compares times (``s.time <= t.time_end + interval 120 seconds``), the bounds of a range
match follow from it, and so do the days of one fact that can match given days of the other.
Predicates of any other form are left to the join itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_MOMENT = re.compile(
    r"(?:(?P<day>to_date|date)\s*\(\s*)?(?P<table>[st])\.(?P<column>\w+)(?(day)\s*\))"
    r"(?:\s*(?P<sign>[+-])\s*interval\s+'?(?P<count>\d+)'?\s+(?P<unit>second|minute|hour|day)s?'?)?", re.I)
_COMPARISON = re.compile(r"(?P<left>[^<>=!]+?)\s*(?P<op>>=|<=|=|>|<)\s*(?P<right>[^<>=!]+)")
_BETWEEN = re.compile(r"(?P<value>.+?)\s+between\s+(?P<low>.+?)\s+and\s+(?P<high>.+)", re.I)
_TURNED = {">=": "<=", "<=": ">=", ">": "<", "<": ">", "=": "="}
_DAY_FORMS = (
    (re.compile(r"(?:to_date|date)\s*\(\s*(\w+)\s*\)", re.I), "day"),
    (re.compile(r"cast\s*\(\s*(\w+)\s+as\s+date\s*\)", re.I), "day"),
    (re.compile(r"(\w+)"), "day"),
    (re.compile(r"trunc\s*\(\s*(?:to_date\s*\(\s*)?(\w+)\s*\)?\s*,\s*'(\w+)'\s*\)", re.I), None),
)
_TRUNC_UNITS = {"week": "week", "month": "month", "mon": "month", "mm": "month", "quarter": "quarter",
                "year": "year", "yyyy": "year", "yy": "year"}


@dataclass(frozen=True)
class Moment:
    """A column of the source or the target, as it is or cut to its day, moved by some seconds."""

    text: str
    table: str
    column: str
    whole_day: bool
    shift: int

    def span(self, days: tuple[int, int]) -> tuple[int, int]:
        """Seconds that this moment lies in when its column lies in ``days`` (first and last, since 1970)."""
        return days[0] * 86400 + self.shift, days[1] * 86400 + 86399 + self.shift


@dataclass(frozen=True)
class Comparison:
    """``source op target``, such as ``s.time >= t.time``."""

    source: Moment
    op: str
    target: Moment

    def possible(self, source_days: tuple[int, int], target_days: tuple[int, int]) -> bool:
        """Whether rows of these days can satisfy the comparison; never False when one can."""
        (s_low, s_high), (t_low, t_high) = self.source.span(source_days), self.target.span(target_days)
        return (self.op in ("<", "<=") or s_high >= t_low) and (self.op in (">", ">=") or s_low <= t_high)


def moment(text: str) -> Moment | None:
    m = _MOMENT.fullmatch(text.strip())
    if not m:
        return None
    shift = int(m["count"] or 0) * _UNITS[(m["unit"] or "second").lower()] * (-1 if m["sign"] == "-" else 1)
    return Moment(text.strip(), m["table"].lower(), m["column"], bool(m["day"]), shift)


def comparisons(conjunctions: Iterable) -> list[Comparison]:
    """The comparisons of a source column with a target column among the predicates of a join."""
    found = []
    for text in conjunctions:
        if not isinstance(text, str):
            continue
        between, simple = _BETWEEN.fullmatch(text.strip()), _COMPARISON.fullmatch(text.strip())
        if between:
            parts = [(between["value"], ">=", between["low"]), (between["value"], "<=", between["high"])]
        elif simple:
            parts = [(simple["left"], simple["op"], simple["right"])]
        else:
            continue
        for left, op, right in parts:
            a, b = moment(left), moment(right)
            if a and b and a.table != b.table:
                found.append(Comparison(a, op, b) if a.table == "s" else Comparison(b, _TURNED[op], a))
    return found


def bounded_range(conjunctions: Iterable) -> tuple[str, str, str] | None:
    """``(source time, from, to)`` if a source time has to lie between two times of the target."""
    found = [c for c in comparisons(conjunctions) if not (c.source.whole_day or c.source.shift or c.target.whole_day)]
    for low in found:
        for high in found:
            if low.op in (">", ">=") and high.op in ("<", "<=") and low.source == high.source:
                return low.source.text, low.target.text, high.target.text
    return None


def grouping_unit(date_expression) -> tuple[str, str] | None:
    """The column and the unit (day, week, month, quarter, year) that a rollup's date expression cuts it to."""
    for form, unit in _DAY_FORMS:
        m = form.fullmatch(str(date_expression).strip())
        if m:
            unit = unit or _TRUNC_UNITS.get(m[2].lower())
            return (m[1], unit) if unit else None
    return None
