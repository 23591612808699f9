"""The fact: a DataFrame together with the columns that key it."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

RUN_ID = "run_id"


def split_names(names: str | list[str] | tuple[str, ...] | None) -> tuple[str, ...]:
    """Turn ``"a, b"`` or ``["a", "b"]`` into a tuple of stripped column names."""
    if names is None:
        return ()
    if isinstance(names, str):
        parts = names.split(",")
    else:
        parts = list(names)
    return tuple(p.strip() for p in parts if p and p.strip())


class KeyViolation(ValueError):
    """A fact load whose key is NULL or repeated; raised before anything is written."""

    def __init__(self, fact_id: str, key: tuple[str, ...], samples: list):
        self.fact_id, self.key, self.samples = fact_id, key, samples
        super().__init__(f"fact {fact_id!r}: key {list(key)} is NULL or repeated, e.g. {samples}")


@dataclass(frozen=True)
class FactSpec:
    """Identity and key of a fact: entity and dimension columns, the date, an optional expiry."""

    id: str
    entity: tuple[str, ...]
    date: str
    expire: str | None = None

    @classmethod
    def of(cls, id: str, entity, date: str, expire: str | None = None) -> "FactSpec":
        return cls(id=id, entity=split_names(entity), date=date.strip(),
                   expire=expire.strip() if expire else None)

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.entity, self.date) + ((self.expire,) if self.expire else ())


@dataclass(frozen=True)
class Fact:
    """A fact's rows plus its key. ``unique_on`` names columns already proven unique."""

    df: DataFrame
    spec: FactSpec
    unique_on: tuple[str, ...] | None = None

    @property
    def id(self) -> str:
        return self.spec.id

    @property
    def key(self) -> tuple[str, ...]:
        return self.spec.key

    @property
    def date(self) -> str:
        return self.spec.date

    def with_df(self, df: DataFrame, unique_on: tuple[str, ...] | None = None) -> "Fact":
        return replace(self, df=df, unique_on=unique_on)

    @property
    def key_is_unique_by_construction(self) -> bool:
        """True when the rows were grouped by a subset of the key, so no key repeats."""
        return self.unique_on is not None and set(self.unique_on) <= set(self.key)
