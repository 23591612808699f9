"""Facts stored as day-partitioned Parquet: write, upsert, patch and read them.

Layout: ``<root>/<fact id>/fact_day=YYYY-MM-DD/part-*.parquet``. Every write
first lands in a private staging folder (``<root>/_staging/...``) that readers
never see; the key is checked there, and only then are the touched days swapped
in with Spark's dynamic partition overwrite. Days a run does not touch keep their
files, so a load rewrites only what it changed, and a run stopped midway is
repaired by running it again with the same run id.

Beside the files, the store keeps a small table of partitions: the days that each
date column of a partition spans, and the same for the rows that each run wrote.
Later steps read it to find the folders they need, so a run costs what it touches.
Loads into a stored fact write the table before the files, so it may name a folder
too many, never one too few.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructField, StructType, TimestampNTZType, TimestampType

from factloom.fact import RUN_ID, Fact, FactSpec, KeyViolation
from factloom.operators.moments import comparisons, grouping_unit

PARTITION_COLUMN = "fact_day"
ROW_ID = "row_id"
NULL_KEY = "NULL in the key of a fact"
# Up to so many rows, a join may send one side whole to every task.
FEW_ROWS = 100_000

# Days since 1970 that the date columns of some rows span: column -> (first, last), None if all are NULL.
Spans = dict[str, "tuple[int, int] | None"]
# The same for each partition, which is named by its date.
PartSpans = dict[str, Spans]


def _widened(a: Spans, b: Spans) -> Spans:
    """Spans that hold both; a column that one of them doesn't know stays unknown."""
    out: Spans = {}
    for c in a.keys() & b.keys():
        known = [x for x in (a[c], b[c]) if x is not None]
        out[c] = (min(x[0] for x in known), max(x[1] for x in known)) if known else None
    return out


def _whole_units(days: tuple[int, int], unit: str) -> tuple[int, int]:
    """The first and last day of the weeks, months, quarters or years that some days lie in."""
    first, last = (dt.date(1970, 1, 1) + dt.timedelta(d) for d in days)
    if unit == "week":
        first, last = first - dt.timedelta(first.weekday()), last + dt.timedelta(6 - last.weekday())
    elif unit != "day":
        months = {"month": 1, "quarter": 3, "year": 12}[unit]
        first = first.replace(month=(first.month - 1) // months * months + 1, day=1)
        month = (last.month - 1) // months * months + months
        last = dt.date(last.year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
    return (first - dt.date(1970, 1, 1)).days, (last - dt.date(1970, 1, 1)).days


def stamp(df: DataFrame, run_id: int | None) -> DataFrame:
    """Set the run id on every row (write_fact's stamp); with None, rows keep the one they carry."""
    return df if run_id is None else df.withColumn(RUN_ID, F.lit(int(run_id)).cast("bigint"))


def join_side(df: DataFrame, measured: list) -> DataFrame:
    """Rows to join with, sorted and shuffled if there are many.

    The planner knows the size of their compressed files only, and would gather and send out
    many times as much.
    """
    return df if sum(r["rows"] for r in measured) <= FEW_ROWS else df.hint("merge")


def key_problems(df: DataFrame, key: tuple[str, ...], proven_unique: bool = False,
                 limit: int = 5) -> list:
    """Up to ``limit`` keys that are NULL or repeated (enforce_key).

    When the rows were grouped by a subset of the key, repeats are impossible
    and only the NULL test runs (a scan of the key columns, no shuffle).
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    if proven_unique:
        return [r.asDict() for r in df.where(any_null).select(*key).limit(limit).collect()]
    bad = df.groupBy(*key).count().where((F.col("count") > 1) | any_null)
    return [r.asDict() for r in bad.limit(limit).collect()]


def evolve_to(existing: StructType, patch: DataFrame, columns: list[str]) -> DataFrame:
    """Cast patch columns to the type of an existing fact column (evolve_schema).

    New columns keep their own type; booleans are stored as int.
    """
    types: dict[str, DataType] = {f.name: f.dataType for f in existing.fields}
    out = []
    for name in patch.columns:
        c = F.col(name)
        if name in columns:
            dtype = dict((f.name, f.dataType) for f in patch.schema.fields)[name]
            if name in types:
                c = c.cast(types[name])
            elif dtype.typeName() == "boolean":
                c = c.cast("int")
        out.append(c.alias(name))
    return patch.select(*out)


class FactStore:
    """Facts of one namespace, stored under ``root`` (a shared, cluster-visible folder)."""

    def __init__(self, spark: SparkSession, root: str, month_partitioned: tuple[str, ...] = ()):
        """``month_partitioned`` names facts whose files are grouped by month instead of by day,
        for facts whose dates spread over many years (such as holding start dates)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.month_partitioned = set(month_partitioned)
        self._specs: dict[str, FactSpec] = {}

    # -- locations and metadata -------------------------------------------------
    def path(self, fact_id: str) -> str:
        return f"{self.root}/{fact_id}"

    def _spec_path(self, fact_id: str) -> str:
        return f"{self.root}/_specs/{fact_id}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def write_text(self, path: str, text: str) -> None:
        fs, hpath = self._fs(path)
        out = fs.create(hpath, True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def read_text(self, path: str) -> str | None:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def exists(self, fact_id: str) -> bool:
        if fact_id in self._specs:
            return True
        fs, hpath = self._fs(self._spec_path(fact_id))
        return bool(fs.exists(hpath))

    def save_spec(self, spec: FactSpec, schema: StructType) -> None:
        """Write the fact's key and stored schema next to its files (a few hundred bytes)."""
        schema = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
        grain = "month" if spec.id in self.month_partitioned else "day"
        text = json.dumps({"id": spec.id, "entity": list(spec.entity), "date": spec.date,
                           "expire": spec.expire, "grain": grain, "schema": json.loads(schema.json())})
        self.write_text(self._spec_path(spec.id), text)
        self._specs[spec.id] = (spec, schema)

    def _load_spec(self, fact_id: str) -> tuple[FactSpec, StructType]:
        if fact_id not in self._specs:
            text = self.read_text(self._spec_path(fact_id))
            if text is None:
                raise KeyError(f"unknown fact {fact_id!r}")
            d = json.loads(text)
            spec = FactSpec(d["id"], tuple(d["entity"]), d["date"], d["expire"])
            if d.get("grain") == "month":
                self.month_partitioned.add(spec.id)
            self._specs[fact_id] = (spec, StructType.fromJson(d["schema"]))
        return self._specs[fact_id]

    def spec(self, fact_id: str) -> FactSpec:
        return self._load_spec(fact_id)[0]

    # -- the table of partitions ----------------------------------------------------
    def _spans_path(self, fact_id: str, run_id: int | None = None) -> str:
        return f"{self.root}/_partitions/{fact_id}/{'all' if run_id is None else f'run-{int(run_id)}'}"

    def partition_spans(self, fact_id: str, run_id: int | None = None) -> PartSpans:
        """The partitions of a fact, or those that a run wrote, with the days that their date columns span."""
        text = self.read_text(self._spans_path(fact_id, run_id))
        return json.loads(text) if text else {}

    def runs(self, fact_id: str) -> set[int]:
        """The runs that wrote rows of a fact."""
        fs, folder = self._fs(f"{self.root}/_partitions/{fact_id}")
        if not fs.exists(folder):
            return set()
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        return {int(n.removeprefix("run-")) for n in names if n.startswith("run-")}

    def _note_spans(self, fact_id: str, run_ids: Iterable[int], written: PartSpans) -> None:
        """Add the rows that runs are about to write to the table of partitions."""
        for run in (None, *run_ids):
            known = self.partition_spans(fact_id, run)
            for part, spans in written.items():
                known[part] = _widened(known[part], spans) if part in known else spans
            self.write_text(self._spans_path(fact_id, run), json.dumps(known))

    @staticmethod
    def _measure(rows: DataFrame, *more: Column) -> list:
        """One row for each partition: the days that each date column spans, the number of rows, the runs, and further aggregates."""
        dated = [f.name for f in rows.schema.fields if f.name != PARTITION_COLUMN
                 and isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]
        ends = [F.unix_date(F.to_date(end(c))) for c in dated for end in (F.min, F.max)]
        spans = F.create_map(*[x for i, c in enumerate(dated) for x in (F.lit(c), F.array(ends[2 * i], ends[2 * i + 1]))])
        runs = [F.collect_set(RUN_ID).alias("runs")] if RUN_ID in rows.columns else []
        return rows.groupBy(PARTITION_COLUMN).agg(spans.alias("spans"), F.count("*").alias("rows"), *runs, *more).collect()

    def _note_loaded(self, fact_id: str, measured: list) -> None:
        """Note where the rows of each run go. Several runs are noted together: their folders, not their own days."""
        self._note_spans(fact_id, sorted({n for r in measured for n in r["runs"]}), self._spans_of(measured))

    @staticmethod
    def _spans_of(measured: list) -> PartSpans:
        return {r[PARTITION_COLUMN].isoformat(): {c: None if days[0] is None else tuple(days) for c, days in r["spans"].items()}
                for r in measured if r[PARTITION_COLUMN] is not None}

    # -- reading ----------------------------------------------------------------
    def _read_files(self, fact_id: str) -> DataFrame:
        """Stored rows including the day partition column.

        Read with the schema kept in the spec, so days written before a blend
        added a column read it as NULL without a footer scan of every file.
        """
        schema = self._load_spec(fact_id)[1]
        return self.spark.read.schema(schema).parquet(self.path(fact_id)).where(F.col(RUN_ID).isNotNull())

    def _read_parts(self, fact_id: str, parts: Iterable[str]) -> DataFrame | None:
        """Stored rows of the partitions named in ``parts`` by their dates.

        Only those folders are listed and read, so a run touching two days of a
        fact with years of days neither lists nor scans the rest.
        """
        wanted = {f"{PARTITION_COLUMN}={p}" for p in parts}
        fs, root = self._fs(self.path(fact_id))
        if not wanted or not fs.exists(root):
            return None
        present = {st.getPath().getName() for st in fs.listStatus(root)}
        paths = [f"{self.path(fact_id)}/{name}" for name in sorted(wanted & present)]
        if not paths:
            return None
        schema = self._load_spec(fact_id)[1]
        return self.spark.read.schema(schema).option("basePath", self.path(fact_id)).parquet(*paths).where(F.col(RUN_ID).isNotNull())

    def read(self, fact_id: str, parts: Iterable[str] | None = None) -> Fact:
        """The stored fact, or only those of its partitions that are named by their dates."""
        if parts is None:
            df = self._read_files(fact_id)
        else:
            df = self._read_parts(fact_id, parts)
            if df is None:
                df = self.spark.createDataFrame([], self._load_spec(fact_id)[1])
        cols = [c for c in df.columns if c not in (PARTITION_COLUMN, RUN_ID, ROW_ID)]
        tail = [RUN_ID] + ([ROW_ID] if ROW_ID in df.columns else [])
        return Fact(df.select(*cols, *tail), self.spec(fact_id))

    def read_written(self, fact_id: str, run_id: int) -> Fact:
        """The partitions that a run wrote, with all their rows."""
        return self.read(fact_id, self.partition_spans(fact_id, run_id))

    def run_delta(self, fact_id: str, run_id: int) -> DataFrame:
        """Rows last written by run ``run_id`` (equality, not 'since'), read from the folders it wrote."""
        return self.read_written(fact_id, run_id).df.where(F.col(RUN_ID) == F.lit(int(run_id)))

    def read_groups(self, fact_id: str, written: PartSpans, date_expression) -> Fact:
        """The partitions that can hold a row of a group with written rows, groups being cut by a date.

        ``written`` tells what was written, see :meth:`partition_spans`. Where the expression is no
        plain day, week, month, quarter or year of a column, that is all partitions.
        """
        unit = grouping_unit(date_expression)
        if unit is None:
            return self.read(fact_id)
        if any(unit[0] not in spans for spans in written.values()):
            return self.read(fact_id)
        touched = {_whole_units(spans[unit[0]], unit[1]) for spans in written.values() if spans[unit[0]]}
        return self.read(fact_id, self._parts_where(fact_id, lambda spans: unit[0] not in spans or bool(spans[unit[0]]) and any(
            first <= spans[unit[0]][1] and spans[unit[0]][0] <= last for first, last in touched)))

    def _parts_where(self, fact_id: str, test: Callable[[Spans], bool]) -> list[str]:
        return [part for part, spans in self.partition_spans(fact_id).items() if test(spans)]

    def spans_of(self, fact: Fact) -> PartSpans:
        """Where the rows of a fact would be stored, with the days that their date columns span."""
        return self._spans_of(self._measure(fact.df.withColumn(PARTITION_COLUMN, self._part(fact.spec))))

    def read_matches(self, target_id: str, source_id: str, run_ids: Iterable[int], conjunctions) -> tuple[Fact, Fact]:
        """The partitions of a target that can match what runs wrote of a source, and those of the source that can match them.

        The time comparisons among the predicates decide; others don't narrow the choice.
        """
        tests = comparisons(conjunctions)

        def can_match(source: Spans, target: Spans) -> bool:
            for t in tests:
                if t.source.column in source and t.target.column in target:
                    s, g = source[t.source.column], target[t.target.column]
                    if s is None or g is None or not t.possible(s, g):
                        return False
            return True

        new = [spans for run_id in run_ids for spans in self.partition_spans(source_id, run_id).values()]
        targets = {part: spans for part, spans in self.partition_spans(target_id).items() if any(can_match(s, spans) for s in new)}
        sources = self._parts_where(source_id, lambda s: any(can_match(s, spans) for spans in targets.values()))
        return self.read(target_id, targets), self.read(source_id, sources)

    # -- writing ----------------------------------------------------------------
    def _stage(self, df: DataFrame, fact_id: str) -> tuple[DataFrame, str]:
        where = f"{self.root}/_staging/{fact_id}-{uuid.uuid4().hex[:12]}"
        df.write.option("compression", "zstd").parquet(where)
        return self.spark.read.schema(df.schema).parquet(where), where

    def _drop_staging(self, where: str) -> None:
        """Remove a staging folder this store created in the same call."""
        fs, hpath = self._fs(where)
        fs.delete(hpath, True)

    def _write_days(self, spec: FactSpec, df: DataFrame) -> None:
        """Swap in the days present in ``df``; other days keep their files.

        A rebalance on the day lets adaptive execution pack small days into one
        task and split a large day over several, so each day gets a few files
        of a useful size without a sampling pass.
        """
        (df.hint("rebalance", PARTITION_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(PARTITION_COLUMN).parquet(self.path(spec.id)))
        if not self.exists(spec.id):
            self.save_spec(spec, df.schema)
            return
        stored = self._load_spec(spec.id)[1]
        added = [f for f in df.schema.fields if f.name not in stored.names]
        if added:
            self.save_spec(spec, StructType(stored.fields + added))

    def _part(self, spec: FactSpec) -> Column:
        """Partition value of a row: the day of its date, or the month for month-partitioned facts."""
        day = F.to_date(F.col(spec.date))
        return F.trunc(day, "MM") if spec.id in self.month_partitioned else day

    def upsert(self, fact: Fact, run_id: int | None, check_key: bool = True,
               row_ids: bool = False, read_back: bool = True, moved_from: DataFrame | None = None) -> Fact | None:
        """Replace whole rows whose key is in ``fact``, insert new keys, keep the rest.

        Replaced rows lose columns that blends added earlier (they come back NULL).
        Fails with :class:`KeyViolation` before anything is visible when the key is NULL or
        repeated; when the rows were grouped by a subset of the key, repeats are
        impossible and only the NULL test runs. Columns the fact already has keep
        their stored type, and a value that doesn't fit it fails before writing. In a fact
        that has row ids, every row has one; the first load that asks for them gives one to
        the rows already stored. With ``run_id`` None the rows carry the ids of several runs.
        ``moved_from`` holds keys of stored rows that go without a replacement, such as the old
        places of rows whose date has changed.
        """
        exists = self.exists(fact.id)
        if row_ids and exists and ROW_ID not in self._load_spec(fact.id)[1].names:
            self._number_stored_rows(fact.spec)
        stored = self._load_spec(fact.id)[1] if exists else StructType([])
        typed = evolve_to(stored, fact.df, stored.names)
        rows = stamp(typed, run_id).withColumn(PARTITION_COLUMN, self._part(fact.spec))
        if row_ids or ROW_ID in stored.names:
            rows = rows.withColumn(ROW_ID, F.lit(self._next_row_id(fact.id)) + F.monotonically_increasing_id())
        if not exists and (fact.key_is_unique_by_construction or not check_key):
            self._first_load(fact, rows, check_key)
        else:
            self._merge(fact, rows, check_key, moved_from)
        return self.read(fact.id) if read_back else None

    def _first_load(self, fact: Fact, rows: DataFrame, check_key: bool) -> None:
        """Write the first rows of a fact straight into its folders; a NULL in the key fails the write."""
        if check_key:
            complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in fact.key])
            named = F.concat(F.lit(f"{NULL_KEY}: "), F.to_json(F.struct(*fact.key)))
            rows = rows.withColumn(PARTITION_COLUMN, F.when(complete, F.col(PARTITION_COLUMN)).otherwise(F.raise_error(named)))
        try:
            self._write_days(fact.spec, rows)
        except PySparkException as err:
            if NULL_KEY not in str(err):
                raise
            example = str(err).split(f"{NULL_KEY}: ", 1)[1].splitlines()[0]
            raise KeyViolation(fact.id, fact.key, [example]) from err
        measured = self._measure(self._read_files(fact.id), *self._top_id(rows))
        self._note_loaded(fact.id, measured)
        self._note_row_ids(fact.id, measured)

    def _merge(self, fact: Fact, rows: DataFrame, check_key: bool, moved_from: DataFrame | None) -> None:
        """Check the key of the rows, and write the days they touch anew.

        The rows are computed once and kept by the executors meanwhile; what a lost one held is
        computed again.
        """
        key = fact.key
        new = rows.persist()
        try:
            any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
            measured = self._measure(new, F.count_if(any_null).alias("nulls"), *self._top_id(new))
            if check_key:
                bad = key_problems(new, key, proven_unique=True) if any(r["nulls"] for r in measured) else []
                if not bad and not fact.key_is_unique_by_construction:
                    bad = key_problems(new, key)
                if bad:
                    raise KeyViolation(fact.id, key, bad)
            written = self._spans_of(measured)
            replaced, left = new.select(*key), []
            if moved_from is not None:
                replaced = replaced.union(moved_from.select(*key))
                left = [r[0] for r in moved_from.select(self._part(fact.spec)).distinct().collect() if r[0]]
            old = self._read_parts(fact.id, {*written, *(day.isoformat() for day in left)}) if self.exists(fact.id) else None
            out = new
            if old is not None:
                kept = old.join(join_side(replaced, measured), list(key), "left_anti").select(*old.columns)
                out = kept.unionByName(new, allowMissingColumns=True)
            if left:
                # A folder is only written anew if it gets a row; one without a run, which readers skip, stands for none.
                out = out.unionByName(self.spark.createDataFrame([(day,) for day in left], f"{PARTITION_COLUMN} date"), allowMissingColumns=True)
            self._note_loaded(fact.id, measured)
            self._note_row_ids(fact.id, measured)
            if written or left or not self.exists(fact.id):
                self._write_days(fact.spec, out)
        finally:
            new.unpersist()

    # -- row ids ------------------------------------------------------------------
    @staticmethod
    def _top_id(rows: DataFrame) -> list[Column]:
        return [F.max(ROW_ID).alias("top_id")] if ROW_ID in rows.columns else []

    def _next_row_id(self, fact_id: str) -> int:
        return int(self.read_text(f"{self.root}/_row_ids/{fact_id}") or 0)

    def _note_row_ids(self, fact_id: str, measured: list) -> None:
        """Keep the next free row id beside the fact, so that no load has to look for the highest one."""
        if measured and "top_id" in measured[0]:
            top = max(r["top_id"] for r in measured)
            self.write_text(f"{self.root}/_row_ids/{fact_id}", str(max(self._next_row_id(fact_id), top + 1)))

    def _number_stored_rows(self, spec: FactSpec) -> None:
        """Give a row id to every row of a fact that was stored without ids (assign_row_id)."""
        self._write_days(spec, self._read_files(spec.id).withColumn(ROW_ID, F.monotonically_increasing_id()))
        self._note_row_ids(spec.id, self._read_files(spec.id).agg(F.max(ROW_ID).alias("top_id")).where("top_id is not null").collect())

    def replace(self, fact: Fact, run_id: int, changed: Iterable[str] = ()) -> Fact:
        """Rewrite every row of a fact (a window step restamps the whole fact).

        The new rows may be computed from the stored ones: the rewrite is one job
        that reads the old files and swaps in the new days only when it commits.
        ``changed`` names the columns with new values; the others keep theirs.
        """
        out = stamp(fact.df, run_id).withColumn(PARTITION_COLUMN, self._part(fact.spec))
        changed = set(changed)
        self._note_spans(fact.id, [run_id], {part: {c: days for c, days in spans.items() if c not in changed}
                                           for part, spans in self.partition_spans(fact.id).items()})
        self._write_days(fact.spec, out)
        return self.read(fact.id)

    def patch(self, fact_id: str, patch: DataFrame, columns: list[str], run_id: int) -> Fact:
        """Overwrite ``columns`` and the run id on rows whose key is in ``patch`` (update_matched).

        Values are written even when NULL; unmatched rows are untouched, and only
        days holding a matched row are rewritten. Missing columns are added as
        nullable; an existing column keeps its type.
        """
        spec = self.spec(fact_id)
        key = list(spec.key)
        stored_schema = self._load_spec(fact_id)[1]
        patch = evolve_to(stored_schema, patch.select(*key, *columns), columns)
        staged, where = self._stage(patch.withColumn("_matched", F.lit(True)), f"{fact_id}-patch")
        try:
            measured = self._measure(staged.withColumn(PARTITION_COLUMN, self._part(spec)))
            written = self._spans_of(measured)
            touched = self._read_parts(fact_id, written)
            if touched is None:
                self.save_spec(spec, StructType(stored_schema.fields + [
                    f for f in staged.schema.fields if f.name in columns and f.name not in stored_schema.names]))
                return self.read(fact_id)
            # The rows that this run now owns also keep what the partition holds in its other columns.
            known = self.partition_spans(fact_id)
            self._note_spans(fact_id, [run_id], {part: {**known[part], **{c: days for c, days in spans.items() if c in columns}}
                                               for part, spans in written.items() if part in known})
            stored = touched
            joined = touched.alias("o").join(join_side(staged, measured).alias("p"), key, "left")
            matched = F.col("p._matched").isNotNull()
            out_cols = []
            for name in stored.columns:
                if name in key:
                    out_cols.append(F.col(name))
                elif name in columns:
                    out_cols.append(F.when(matched, F.col(f"p.{name}"))
                                    .otherwise(F.col(f"o.{name}")).alias(name))
                elif name == RUN_ID:
                    out_cols.append(F.when(matched, F.lit(int(run_id)).cast("bigint"))
                                    .otherwise(F.col(f"o.{RUN_ID}")).alias(RUN_ID))
                else:
                    out_cols.append(F.col(f"o.{name}"))
            for name in columns:
                if name not in stored.columns:
                    out_cols.append(F.when(matched, F.col(f"p.{name}")).alias(name))
            self._write_days(spec, joined.select(*out_cols))
        finally:
            self._drop_staging(where)
        return self.read(fact_id)
