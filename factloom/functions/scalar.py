"""Scalar helpers used by recipes and jobs; all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no thousands separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def as_expr(e: str | Column) -> Column:
    """A Spark SQL expression string or a Column, as a Column."""
    return F.expr(e) if isinstance(e, str) else e


def clean_id(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (other white space is kept)."""
    return F.trim(as_col(c))


def clean_lower(c: str | Column) -> Column:
    """Trim U+0020 spaces, then lower-case."""
    return F.lower(F.trim(as_col(c)))


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC as a timestamp."""
    return F.timestamp_seconds(as_col(c))


def parse_amount(c: str | Column, scale: int = 10) -> Column:
    """Text amount to decimal(38, scale); NULL unless it is a plain decimal number.

    Surrounding U+0020 spaces are ignored; letters, thousands separators,
    exponents and empty text give NULL.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal(38,{scale})"))


def whole_minutes(seconds: str | Column) -> Column:
    """Whole minutes of a second count, rounded down (45 s gives 0)."""
    return F.floor(as_col(seconds) / 60).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def split_top_level(text: str, sep: str = ",") -> list[str]:
    """Split SQL text at separators outside parentheses and quotes."""
    parts, depth, quote, cur = [], 0, None, []
    for ch in text:
        if quote:
            cur.append(ch)
            if ch == quote:
                quote = None
            continue
        if ch in "'\"`":
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
            continue
        cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def order_terms(preference: str | list) -> list[Column]:
    """Sort columns for an order list, with NULL sorting as the largest value.

    ``"p desc, q"`` puts NULL first for ``p`` and last for ``q``. Each term may
    end with ``asc``/``desc`` and an explicit ``nulls first``/``nulls last``.
    A list of such terms, or of Columns, is also accepted.
    """
    terms = split_top_level(preference) if isinstance(preference, str) else list(preference)
    cols = []
    for term in terms:
        if isinstance(term, Column):
            cols.append(term)
            continue
        words = term.split()
        nulls = None
        if len(words) >= 3 and words[-2].lower() == "nulls" and words[-1].lower() in ("first", "last"):
            nulls = words[-1].lower()
            words = words[:-2]
        direction = "asc"
        if words and words[-1].lower() in ("asc", "desc"):
            direction = words[-1].lower()
            words = words[:-1]
        c = F.expr(" ".join(words))
        if nulls is None:
            nulls = "first" if direction == "desc" else "last"
        cols.append(getattr(c, f"{direction}_nulls_{nulls}")())
    return cols
