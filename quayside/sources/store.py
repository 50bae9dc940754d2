"""Versioned Parquet tables with one-step publication, and retry-safe append tables.

Parquet files are immutable, so a keyed write produces a new *version* of the table.
:class:`TableStore` keeps versions under ``<root>/tables/<name>/<version>`` and a
manifest log under ``<root>/_manifest/seq=<n>/entry=<id>``. Each manifest entry is a small JSON
dataset written by Spark and lists the current version of every table; Spark's
output committer makes a whole entry visible at once, so publishing several tables in
one entry switches all of them together, and a failed write leaves the previous entry
current. Readers take the entry with the greatest sequence number. Entry ids are unique, so
what an interrupted publish leaves behind never stands in the way of the next one.

:class:`AppendTable` is a partitioned Parquet table written one batch at a time with
dynamic partition overwrite: rewriting a batch id replaces that batch only, so a
retried batch is stored once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableStore:
    """Named tables whose current versions are published through a manifest log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- manifest ------------------------------------------------------------------

    def manifest(self) -> tuple[int, dict[str, str]]:
        """The latest manifest entry: its sequence number and ``{name: path}``."""
        log = f"{self.root}/_manifest"
        for number in sorted((n for n in self.folders(log) if n.startswith("seq=")), reverse=True):
            rows = self.spark.read.schema("entry string, name string, path string").json(f"{log}/{number}").collect()
            if rows:  # an interrupted publish leaves no rows
                last = max(r["entry"] for r in rows)
                return int(number.removeprefix("seq=")), {r["name"]: r["path"] for r in rows if r["entry"] == last and r["path"] is not None}
        return 0, {}

    def current_path(self, name: str) -> str | None:
        return self.manifest()[1].get(name)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name} has no published version under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, versions: dict[str, str | None], drop_previous: bool = True) -> int:
        """Switch every named table to its new version in one manifest entry.

        A ``None`` version removes the name. Previous versions this store wrote itself
        are deleted after the switch when ``drop_previous``.
        """
        seq, current = self.manifest()
        nxt = dict(current)
        for name, path in versions.items():
            if path is None:
                nxt.pop(name, None)
            else:
                nxt[name] = path
        rows = json.dumps([{"name": name, "path": path} for name, path in sorted(nxt.items())] or [{"name": "", "path": None}])
        # As a literal the entry needs no Python worker, which would take most of the time of a publish.
        entry = self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), "array<struct<name:string,path:string>>")))
        entry.write.mode("errorifexists").json(f"{self.root}/_manifest/seq={seq + 1:012d}/entry={uuid.uuid4().hex}")
        if drop_previous:
            for name in versions:
                old = current.get(name)
                if old and old != nxt.get(name) and old in self._written:
                    self._delete(old)
        return seq + 1

    def publish_in_turn(self, name: str, versions: Sequence[str], without: Sequence[str] = ()) -> None:
        """Publish ``name`` at each of ``versions``, in this order, and drop the names ``without``.

        Each version has a manifest entry of its own, a single file that appears at once. One job writes
        them all, so a stop half-way leaves the table at one of the versions or as it was.
        """
        seq, current = self.manifest()
        entry = "array<struct<name:string,path:string>>"
        others = json.dumps([{"name": n, "path": path} for n, path in sorted(current.items()) if n != name and n not in without])
        turns = json.dumps([{"name": f"{seq + i:012d}", "path": version} for i, version in enumerate(versions, 1)])
        (self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(turns), entry)))
         .select(F.col("name").alias("seq"), F.lit(uuid.uuid4().hex).alias("entry"),
                 F.inline(F.concat(F.from_json(F.lit(others), entry), F.array(F.struct(F.lit(name).alias("name"), "path")))))
         .write.mode("append").partitionBy("seq", "entry").json(f"{self.root}/_manifest"))

    # -- versions ------------------------------------------------------------------

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}/v-{uuid.uuid4().hex[:16]}"

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version of ``name`` and return its path."""
        path = self.new_version_path(name)
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def publish_written(self, versions: dict[str, str | None]) -> int:
        """Publish folders that the caller has just written for this store; it may delete them later."""
        self._written.update(path for path in versions.values() if path)
        return self.publish(versions)

    def folders(self, path: str) -> set[str]:
        """Names of the folders directly under ``path``; none if it doesn't exist."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return {status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()} if fs.exists(hpath) else set()

    def register(self, name: str, path: str) -> int:
        """Publish an existing Parquet path as the current version (the store never deletes it)."""
        return self.publish({name: path})

    def replace(self, name: str, df: DataFrame) -> str:
        """Write and publish a new version of one table."""
        path = self.write_version(name, df)
        self.publish({name: path})
        return path

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
        self._written.discard(path)


class AppendTable:
    """A table appended one batch at a time; rewriting a batch replaces only that batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, batch_col: str = "batch"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.batch_col = batch_col

    def write_batch(self, df: DataFrame, batch_id: int | str) -> None:
        self.write_batches(df, F.lit(str(batch_id)))

    def write_batches(self, df: DataFrame, batch_id: Column) -> None:
        """Write several batches at once; ``batch_id`` names the one that each row belongs to."""
        rows = df.select(*self.schema.fieldNames(), batch_id.alias(self.batch_col))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.batch_col).parquet(self.path))

    def create_empty(self) -> None:
        """Create the table with its schema and no rows."""
        empty = self.spark.createDataFrame([], self.schema).withColumn(self.batch_col, F.lit(None).cast("string"))
        empty.limit(0).write.mode("ignore").parquet(f"{self.path}")

    def read(self) -> DataFrame:
        full = StructType(self.schema.fields + [StructType.fromDDL(f"{self.batch_col} string").fields[0]])
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
