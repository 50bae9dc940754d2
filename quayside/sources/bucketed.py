"""A stored table in buckets by key, where a merge rewrites only the buckets that it touches.

Rows of one key always lie in one bucket, chosen by the key's hash. A merge reads the buckets
that its batch has keys for, writes them anew beside the old ones and switches all of them in one
entry of the store's manifest. Readers see the table before the merge or after it, and a merge
that was interrupted leaves the table as it was.

A series of batches is merged in one pass: each row is stored with the steps of the series between
which it is in the table, and the manifest says at which step the table stands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import keyed
from quayside.sources.store import TableStore

BUCKET = "__bucket"
# Of a row merged in a series: the series, the step that brought the row (NULL: it was there before) and the one that replaced it.
SERIES, SINCE, UNTIL = "__series", "__since", "__until"


class BucketedTable:
    """A table of a :class:`TableStore` with a column list (``schema``), a key and a number of buckets.

    A table that exists keeps the number of buckets it was created with. Choose it so that one
    bucket fits a task, and so that a usual batch touches few of them.
    """

    def __init__(self, store: TableStore, name: str, schema: str, key: Sequence[str], buckets: int = 32):
        self.store = store
        self.spark: SparkSession = store.spark
        self.name = name
        self.schema = schema
        self.key = list(key)
        known = next(iter(self._paths()), None)
        self.buckets = int(known.rsplit("-of-", 1)[1]) if known else buckets

    def _paths(self) -> dict[str, str]:
        """Manifest name and folder of every bucket that holds rows."""
        return {n: path for n, path in self.store.manifest()[1].items() if n.startswith(f"{self.name}/")}

    def _entry(self, bucket: int) -> str:
        return f"{self.name}/{bucket}-of-{self.buckets}"

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        steps = {n.rsplit("/", 1)[1]: step for n, step in self._steps().items()}
        stored = self.spark.read.schema(f"{self.schema}, {SERIES} string, {SINCE} string, {UNTIL} string").parquet(*paths)
        reached = F.lit("")
        for series, step in steps.items():
            reached = F.when(F.col(SERIES) == series, F.lit(step)).otherwise(reached)
        there = (F.col(SINCE).isNull() | (F.col(SINCE) <= reached)) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > reached))
        return stored.where(there).drop(SERIES, SINCE, UNTIL)

    def _steps(self) -> dict[str, str]:
        """Manifest name of every series and the last of its steps that is published."""
        return {n: step for n, step in self.store.manifest()[1].items() if n.startswith(f"{self.name}.step/")}

    def read(self) -> DataFrame:
        return self._rows(list(self._paths().values()))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of every touched bucket by ``combine(rows, batch)``; returns these buckets.

        ``batch`` is read twice. ``combine`` must not give a row another key. The same batch merged again must
        give the same rows, so that a replayed one does no harm.
        """
        touched = sorted(r[0] for r in batch.select(self.bucket_of().alias(BUCKET)).distinct().collect())
        if not touched:
            return []
        current = self._paths()
        rows = self._rows([current[self._entry(b)] for b in touched if self._entry(b) in current])
        merged = combine(rows, batch).select(*rows.columns).withColumn(BUCKET, self.bucket_of())
        path = self.store.new_version_path(self.name)
        merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        filled = self.store.folders(path)
        self.store.publish_written({self._entry(b): f"{path}/{BUCKET}={b}" if f"{BUCKET}={b}" in filled else None for b in touched})
        return touched

    def merge_series(self, batches: DataFrame, step: str, order: Sequence[str]) -> dict[str, list[int]]:
        """Merge batches one after another, publishing the table after each; returns the buckets that each one changes.

        The text column ``step`` says which batch a row belongs to; they are merged in its order. A row
        replaces its key's row unless that one is greater by ``order``. The touched buckets are written
        once for the whole series, so its cost does not grow with the number of batches times the
        table's size. ``batches`` is read twice.
        """
        touched: dict[str, list[int]] = {}
        for name, bucket in sorted(batches.select(step, self.bucket_of()).distinct().collect()):
            touched.setdefault(name, []).append(bucket)
        if not touched:
            return {}
        current, buckets = self._paths(), sorted({b for some in touched.values() for b in some})
        rows = self._rows([current[self._entry(b)] for b in buckets if self._entry(b) in current])
        both = rows.withColumn(SINCE, F.lit(None).cast("string")).unionByName(batches.select(*rows.columns, F.col(step).alias(SINCE)))
        key = [BUCKET, *self.key]
        single = keyed.latest_by_key(both.withColumn(BUCKET, self.bucket_of()).repartition(BUCKET), [*key, SINCE], order,
                                     [c for c in rows.columns if c not in self.key])
        in_turn = Window.partitionBy(*key).orderBy(SINCE)
        greatest = F.max(F.struct(*order, SINCE)).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        taken = single.withColumn("__greatest", greatest).where(F.col(SINCE).eqNullSafe(F.col(f"__greatest.{SINCE}")))
        path = self.store.new_version_path(self.name)
        series = path.rsplit("/", 1)[1]
        (taken.select(*rows.columns, F.lit(series).alias(SERIES), SINCE, F.lead(SINCE).over(in_turn).alias(UNTIL), BUCKET)
         .write.partitionBy(BUCKET).parquet(path))
        # No step of the series is published yet, so this switch leaves the table's rows as they are.
        self.store.publish_written({self._entry(b): f"{path}/{BUCKET}={b}" for b in buckets})
        used = {p.rsplit("/", 2)[1] for p in self._paths().values()}
        self.store.publish_in_turn(f"{self.name}.step/{series}", list(touched), [n for n in self._steps() if n.rsplit("/", 1)[1] not in used])
        return touched
