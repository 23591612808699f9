"""factloom: keyed fact tables built from raw event tables on Spark.

Raw landing tables are turned into keyed facts (``collect_fact``), merged
(``collect_union``), enriched by preference-ranked attribution joins
(``blend_join``) and window columns (``blend_window``), and rolled up by entity
and time (``chop_rollup``). Every load is stamped with a run id so later runs
can restrict their work to what changed. Facts are stored as day-partitioned
Parquet by :class:`factloom.sources.store.FactStore`.
"""

from factloom.fact import Fact, FactSpec, KeyViolation
from factloom.session import build_session, work_root

__all__ = ["Fact", "FactSpec", "KeyViolation", "build_session", "work_root"]
