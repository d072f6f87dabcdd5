"""A warehouse of Parquet tables in three layers under one root folder.

Tables are named `layer.table` (for example `raw_data.sales`). A table's data lies in folders that
never change once written; a small version file lists those that make up the table. Every load
writes new folders and then one new version file, so a stop at any point leaves the old table or
the new one, whole. A reader keeps the version it opened.

A table can be split by the values of one column (for a time, by its day). Upserts then write only
the parts that a batch touches, and retention moves whole parts without reading them.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.functions.columns import ntz_lit
from ledgerline.operators.clean import q
from ledgerline.runtime import hadoop_fs, remove_own

log = logging.getLogger("ledgerline.warehouse")

LAYERS = ("raw_data", "processed_data", "analytics")

#: Name of the folder level that holds one part each.
PART = "_part"

#: Versions whose data stays: the current one, and the one before it for readers that opened it.
KEPT_VERSIONS = 2


class ConcurrentWriteError(RuntimeError):
    """Another writer has published a version of the table since this one read it."""


def part_value(schema: T.StructType, column: str) -> Column:
    """The text that names a row's part: the column's value, or its day if it is a time."""
    time = isinstance(schema[column].dataType, (T.TimestampType, T.TimestampNTZType))
    return (F.to_date(q(column)) if time else q(column)).cast("string")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Data folders and version files that this object wrote and may remove once nothing needs them.
        self._written: dict[str, list[str]] = {}

    # ---- names and versions ---------------------------------------------------
    def location(self, table: str) -> str:
        layer, _, name = table.rpartition(".")
        layer = layer or "raw_data"
        if not name:
            raise ValueError(f"bad table name {table!r}")
        return f"{self.root}/{layer}/{name}"

    def _version_files(self, table: str) -> list[str]:
        fs, Path = hadoop_fs(self.spark, self.root)
        found = fs.globStatus(Path(f"{self.location(table)}/_versions/v*.json"))
        return sorted(str(f.getPath().toString()) for f in found or [])

    def exists(self, table: str) -> bool:
        return bool(self._version_files(table))

    def metadata(self, table: str) -> dict:
        """The current version: schema, primary_key, defaults, partition_by, notes, data and version."""
        files = self._version_files(table)
        return self._load_version(files[-1]) if files else {}

    def _load_version(self, file: str) -> dict:
        fs, Path = hadoop_fs(self.spark, self.root)
        stream = fs.open(Path(file))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, table: str, meta: dict, tidy: bool = True, **changes) -> dict:
        """Make the data listed in `changes` the table, if `meta` is still its current version."""
        meta = {"table": table, "version": 0, "primary_key": None, "defaults": {}, "partition_by": [], "notes": {}, "latest": None, **meta, **changes}
        meta["version"] += 1
        fs, Path = hadoop_fs(self.spark, self.root)
        folder = f"{self.location(table)}/_versions"
        target, draft = f"{folder}/v{meta['version']:012d}.json", f"{folder}/draft-{uuid.uuid4().hex}"
        out = fs.create(Path(draft), True)
        try:
            out.write(bytearray(json.dumps(meta).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(Path(target)) or not fs.rename(Path(draft), Path(target)):
            remove_own(self.spark, draft)
            raise ConcurrentWriteError(f"{table} has changed since version {meta['version'] - 1} was read")
        self._written.setdefault(table, []).append(target)
        if tidy:
            self._tidy(table)
        return meta

    def _tidy(self, table: str) -> None:
        """Remove what this object wrote for versions that are no longer kept."""
        kept = self._version_files(table)[-KEPT_VERSIONS:]
        used = [part["path"] for file in kept for part in self._load_version(file)["data"]]
        names = {file.rsplit("/", 1)[1] for file in kept}
        left = []
        for path in self._written[table]:
            if path.endswith(".json"):
                needed = path.rsplit("/", 1)[1] in names
            else:
                needed = any(part == path or part.startswith(path + "/") for part in used)
            if needed:
                left.append(path)
            else:
                remove_own(self.spark, path if path.endswith(".json") else f"{self.root}/{path}")
        self._written[table] = left

    def tables(self) -> list[str]:
        fs, Path = hadoop_fs(self.spark, self.root)
        found = set()
        for layer in LAYERS:
            for file in fs.globStatus(Path(f"{self.root}/{layer}/*/_versions")) or []:
                table = f"{layer}.{file.getPath().getParent().getName()}"
                if self.exists(table):
                    found.add(table)
        return sorted(found)

    def _open(self, schema: T.StructType, data: list[dict]) -> DataFrame:
        if not data:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{part['path']}" for part in data]
        return self.spark.read.schema(schema).parquet(*paths).select(*[q(c) for c in schema.fieldNames()])

    def read(self, table: str) -> DataFrame:
        meta = self.metadata(table)
        if not meta:
            raise LookupError(f"table {table} does not exist")
        rows = self._open(T.StructType.fromJson(meta["schema"]), meta["data"])
        if not meta["latest"]:
            return rows
        keys, order = meta["latest"]
        newest = Window.partitionBy(*[q(k) for k in keys]).orderBy(*[q(c).desc_nulls_last() for c in order])
        return rows.withColumn("__place", F.row_number().over(newest)).where("__place = 1").drop("__place")

    def _settled(self, table: str) -> dict:
        """The table's metadata, once rows that newer ones replace are gone from its data."""
        meta = self.metadata(table)
        if not meta or not meta["latest"]:
            return meta
        return self._publish(table, meta, data=self._write(self.read(table), table, meta["partition_by"]), latest=None)

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def note(self, table: str, name: str):
        """A value that a load committed together with the table's data, or None."""
        return self.metadata(table).get("notes", {}).get(name)

    # ---- writing data ---------------------------------------------------------
    def _write(self, df: DataFrame, table: str, partition_by: Sequence[str]) -> list[dict]:
        """Write rows to a new folder that no version lists yet, and return its parts."""
        folder = f"{self.location(table)[len(self.root) + 1:]}/data-{uuid.uuid4().hex[:12]}"
        self._written.setdefault(table, []).append(folder)
        if not partition_by:
            df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
            return [{"path": folder}]
        parted = df.withColumn(PART, part_value(df.schema, partition_by[0]))
        # Each part gets files of a good size, however many tasks hold rows of it.
        parted.hint("rebalance", F.col(PART)).write.mode("errorifexists").partitionBy(PART).parquet(f"{self.root}/{folder}")
        fs, Path = hadoop_fs(self.spark, self.root)
        found = fs.globStatus(Path(f"{self.root}/{folder}/{PART}=*")) or []
        names = sorted(str(f.getPath().getName()) for f in found)
        # Null and empty values share the part without a value.
        value = lambda name: None if name.endswith("__HIVE_DEFAULT_PARTITION__") else unquote(name.split("=", 1)[1])
        return [{"path": f"{folder}/{name}", "value": value(name)} for name in names]

    def _discard(self, table: str, data: list[dict]) -> None:
        """Remove data just written that will not be published."""
        for folder in {"/".join(part["path"].split("/")[:3]) for part in data}:
            remove_own(self.spark, f"{self.root}/{folder}")
            self._written[table].remove(folder)

    # ---- loads ----------------------------------------------------------------
    def create(self, table: str, schema: T.StructType, if_exists: str = "ignore",
               primary_key: Sequence[str] | None = None, defaults: dict | None = None,
               partition_by: Sequence[str] | None = None) -> bool:
        """Create an empty table. `if_exists`: ignore, replace or fail. Returns True if created.

        `partition_by` names one column whose values become separate parts.
        """
        meta = self.metadata(table)
        if meta and if_exists == "ignore":
            return False
        if meta and if_exists == "fail":
            raise FileExistsError(f"table {table} already exists")
        key = [k for k in (primary_key or []) if k in schema.fieldNames()] or None
        self._publish(table, {"version": meta.get("version", 0)}, schema=json.loads(schema.json()), data=[], primary_key=key,
                      defaults=defaults or {}, partition_by=list(partition_by or []))
        return True

    def _aligned(self, df: DataFrame, meta: dict) -> DataFrame:
        target = T.StructType.fromJson(meta["schema"])
        extra = [c for c in df.columns if c not in target.fieldNames()]
        if extra:
            raise ValueError(f"columns {extra} are not in table {meta['table']}")
        cols = []
        for f in target.fields:
            if f.name in df.columns:
                value = q(f.name)
            elif f.name in meta["defaults"]:
                value = F.expr(meta["defaults"][f.name])
            else:
                value = F.lit(None)
            cols.append(value.cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def append(self, df: DataFrame, table: str, notes: dict | None = None) -> None:
        """Append by column name; create the table from the frame when it is missing."""
        meta = self._settled(table)
        if not meta:
            return self.replace(df, table, notes=notes)
        data = self._write(self._aligned(df, meta), table, meta["partition_by"])
        self._publish(table, meta, data=meta["data"] + data, notes={**meta["notes"], **(notes or {})})

    def replace(self, df: DataFrame, table: str, primary_key: Sequence[str] | None = None, notes: dict | None = None,
                partition_by: Sequence[str] | None = None) -> None:
        """Replace the table's rows and schema by the frame's; it may read the table itself."""
        meta = self.metadata(table)
        key = list(primary_key) if primary_key is not None else meta.get("primary_key")
        part = [c for c in (partition_by if partition_by is not None else meta.get("partition_by", [])) if c in df.columns]
        data = self._write(df, table, part)
        self._publish(table, meta, schema=json.loads(df.schema.json()), data=data, primary_key=key, partition_by=part, latest=None,
                      notes={**meta.get("notes", {}), **(notes or {})})

    def load(self, df: DataFrame, table: str, if_exists: str = "append") -> None:
        """Load with a strategy: append, replace, or fail (refuse an existing table)."""
        if if_exists == "append":
            self.append(df, table)
        elif if_exists == "replace":
            self.replace(df, table)
        elif if_exists == "fail":
            if self.exists(table):
                raise FileExistsError(f"table {table} already exists")
            self.replace(df, table)
        else:
            raise ValueError(f"unknown load strategy {if_exists!r}")

    def upsert(self, df: DataFrame, table: str, conflict_columns: Sequence[str], update_columns: Sequence[str] | None = None,
               precedence: Sequence[str] | None = None, notes: dict | None = None) -> int:
        """Merge a batch into a table by key and return the batch's row count.

        New keys are inserted; a matched key takes the batch's `update_columns`
        (default all its non-key columns), nulls included, and keeps its other values,
        those of columns that the batch lacks among them.
        Null keys never match. With `precedence` columns, a matched key takes the
        batch row only when its precedence tuple is greater than the stored one,
        so replaying a batch, or batches out of order, converges to the same
        table. An empty key list or a key repeated within the batch
        is an error; the repeat check rides on the merge itself, through
        an observed window count on the key partitioning the join uses anyway.

        On a partitioned table only the parts the batch touches are read and
        written: those of its rows and those holding the stored versions of its
        keys. `notes` are committed in the same step as the rows.
        """
        keys = list(conflict_columns)
        if not keys:
            raise ValueError("upsert needs at least one conflict column")
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise ValueError(f"conflict columns {missing} are not in the batch")
        meta = self._settled(table)
        batch = self._aligned(df, meta) if meta else df
        schema = T.StructType.fromJson(meta["schema"]) if meta else df.schema
        scope, rest = meta.get("data", []), []
        if scope and meta["partition_by"]:
            touched = self._touched_parts(self._open(schema, scope), batch, keys, part_value(schema, meta["partition_by"][0]))
            scope, rest = ([p for p in scope if (p["value"] in touched) == inside] for inside in (True, False))
        obs = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
        copies = F.count(F.lit(1)).over(Window.partitionBy(*[q(k) for k in keys]))
        counted = batch.withColumn("__copies", F.when(~_any_null(keys), copies)).withColumn("__in_b", F.lit(True))
        rows = self._merged(self._open(schema, scope), counted, keys, set(update_columns or df.columns) - set(keys), precedence) if scope else counted
        watched = rows.observe(obs, F.coalesce(F.max("__copies"), F.lit(0)).alias("copies"), F.count("__in_b").alias("rows"))
        data = self._write(watched.drop("__copies", "__in_b"), table, meta.get("partition_by", []))
        found = obs.get
        if found["copies"] > 1:
            self._discard(table, data)
            raise ValueError(f"upsert into {table}: a key of {keys} repeats within the batch")
        self._publish(table, meta, schema=json.loads(schema.json()), data=rest + data, primary_key=meta.get("primary_key") or keys,
                      notes={**meta.get("notes", {}), **(notes or {})})
        return int(found["rows"])

    def _merged(self, target: DataFrame, batch: DataFrame, keys: list[str], updates: set[str], precedence: Sequence[str] | None) -> DataFrame:
        """Stored and batch rows joined by key; `__in_b` is set on rows that the batch holds."""
        cols = target.columns
        old = target.select(F.struct(*[q(c) for c in cols]).alias("t"), *[q(k).alias(f"t_{i}") for i, k in enumerate(keys)])
        new = batch.select(F.struct(*[q(c) for c in cols]).alias("b"), *[q(k).alias(f"b_{i}") for i, k in enumerate(keys)], "__copies", "__in_b")
        joined = old.join(new, [F.col(f"t_{i}") == F.col(f"b_{i}") for i in range(len(keys))], "full_outer")
        take, stored = F.col("b").isNotNull(), F.col("t").isNotNull()
        if precedence:
            newer = F.struct(*[F.col("b")[c] for c in precedence]) > F.struct(*[F.col("t")[c] for c in precedence])
            take = take & (~stored | F.coalesce(newer, F.lit(False)))
        choose = lambda c: F.when(take if c in updates or c in keys else ~stored, F.col("b")[c]).otherwise(F.col("t")[c])
        return joined.select(*[choose(c).alias(c) for c in cols], "__copies", "__in_b")

    def _touched_parts(self, target: DataFrame, batch: DataFrame, keys: list[str], value: Column) -> set[str | None]:
        """Parts of the batch's rows and of the stored versions of its keys.

        The stored side reads only the key and partition columns. The list is
        bounded by the number of parts.
        """
        stored = target.join(batch.select(*[q(k) for k in keys]).dropna(), keys, "left_semi")
        both = batch.select(value.alias("value")).unionByName(stored.select(value.alias("value"))).distinct()
        return {r["value"] or None for r in both.collect()}

    def upsert_in_steps(self, df: DataFrame, table: str, by: str, keys: Sequence[str], order: Sequence[str], mark: str) -> None:
        """Upsert the batches that the values (or days) of column `by` form, one after the other.

        The table must exist. One job writes all batches; each is then committed on its own, in
        order, with its value as the note `mark`. Of the rows of a key, the one that is greatest in the
        `order` columns counts. Readers choose it until all batches are in, when the table is written
        without the replaced rows.
        """
        meta = self.metadata(table)
        for part in self._write(self._aligned(df, meta), table, [by]):
            meta = self._publish(table, meta, tidy=False, data=meta["data"] + [{"path": part["path"], "value": None}], latest=[list(keys), list(order)],
                                 notes={**meta["notes"], mark: part["value"]})
        self._settled(table)

    def add_versions(self, df: DataFrame, table: str, keys: Sequence[str], order: Sequence[str]) -> None:
        """Upsert a batch by adding its rows: of a key's rows, the one greatest in the `order` columns counts.

        The table must exist and the keys must not be null. Stored rows are neither read nor written again. Readers
        choose the rows that count until `settle` or another kind of load removes the others.
        """
        meta = self.metadata(table)
        latest = [list(keys), list(order)]
        if meta["latest"] != latest:
            meta = self._settled(table)
        data = self._write(self._aligned(df, meta), table, meta["partition_by"])
        self._publish(table, meta, data=meta["data"] + data, latest=latest)

    def settle(self, table: str) -> None:
        """Write a table without the rows that newer ones replace, if it holds any."""
        self._settled(table)

    def backup(self, table: str, suffix: str) -> str:
        """Copy a table to `<table>_backup_<suffix>`; an existing backup name is an error."""
        name, meta = f"{table}_backup_{suffix}", self.metadata(table)
        if self.exists(name):
            raise FileExistsError(f"table {name} already exists")
        data = self._write(self.read(table), name, meta["partition_by"])
        self._publish(name, {**meta, "table": name, "version": 0, "latest": None}, data=data)
        return name


def _any_null(columns: Sequence[str]) -> Column:
    return F.array_contains(F.array(*[q(c).isNull() for c in columns]), True)


def split_by_age(warehouse: Warehouse, table: str, archive_table: str, ts_column: str, cutoff: _dt.datetime) -> dict:
    """Move rows with `ts_column` strictly before `cutoff` to an archive table.

    Where the table is split by the days of that column, whole days change hands in the version
    files, and only a day that the cutoff divides is written anew. The archive is published
    first and notes which version of the table it took rows from, so a rerun after a stop
    finishes the move without taking them twice. Rows with a null time stay live.
    """
    meta = warehouse._settled(table)
    schema, total = T.StructType.fromJson(meta["schema"]), warehouse.row_count(table)
    is_old = F.coalesce(q(ts_column) < ntz_lit(cutoff), F.lit(False))
    moved, divided, live = [], meta["data"], []
    if meta["partition_by"] == [ts_column]:
        day = cutoff.date().isoformat()
        moved = [p for p in meta["data"] if p["value"] is not None and p["value"] < day]
        divided = [p for p in meta["data"] if p["value"] == day and cutoff.time() != _dt.time()]
        live = [p for p in meta["data"] if p not in moved and p not in divided]
    # Parts that another table lists are no longer this object's to remove.
    taken = {"/".join(p["path"].split("/")[:3]) for p in moved}
    warehouse._written[table] = [w for w in warehouse._written.get(table, []) if w not in taken]
    rows = warehouse._open(schema, divided)
    if divided:
        live = live + warehouse._write(rows.where(~is_old), table, meta["partition_by"])
    source = {"table": table, "version": meta["version"], "cutoff": cutoff.isoformat()}
    archive = warehouse.metadata(archive_table) or {
        "version": 0, "data": [], "schema": meta["schema"], "primary_key": None, "defaults": meta["defaults"],
        "partition_by": meta["partition_by"], "notes": {}}
    if archive["partition_by"] != meta["partition_by"] or archive["schema"] != meta["schema"]:
        raise ValueError(f"{archive_table} does not have the columns and parts of {table}")
    if archive["notes"].get("taken") != source:
        if divided:
            moved = moved + warehouse._write(rows.where(is_old), archive_table, meta["partition_by"])
        warehouse._publish(archive_table, archive, data=archive["data"] + moved, notes={**archive["notes"], "taken": source, "taken_parts": len(moved)})
    else:
        moved = archive["data"][len(archive["data"]) - archive["notes"]["taken_parts"]:]
    counts = {"archive": warehouse._open(schema, moved).count(), "live": warehouse._open(schema, live).count(), "total": total}
    if counts["archive"] + counts["live"] != total:
        raise RuntimeError(f"retention of {table}: {counts['archive']} archived + {counts['live']} live != {total} read")
    warehouse._publish(table, meta, data=live)
    return counts
