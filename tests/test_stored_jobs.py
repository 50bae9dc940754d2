"""Jobs that store their results: what they return and what can be read back."""

from __future__ import annotations

import json
import tempfile

import pytest

from quayside.operators import kpi
from quayside.plans import kpi_sql as K, order_sql as O, registry_jobs, stored_jobs as S
from quayside.sources.store import TableStore
from quayside.sources.tables import table_path

from compare import assert_same_rows
from conftest import duck


def expected(tables_dir: str, sql: str) -> list[dict]:
    cur = duck(tables_dir).execute(sql)
    return [dict(zip([d[0] for d in cur.description], r)) for r in cur.fetchall()]


@pytest.mark.parametrize("job,table,sql", [
    (S.load_pending_kpis, "kpi_staging", K.KPI_ROWS_AFTER_KEY_REPLACE_SQL),
    (S.load_pending_order_items, "order_items_staging", O.ORDER_ITEMS_REPLACED_SQL),
    (S.merge_registry_events, "etl_registry", O.REGISTRY_MERGE_SQL),
    (S.quarantine_kpi_docs, "kpi_quarantine", K.KPI_REJECTED_DOCS_SQL),
    (S.quarantine_order_docs, "order_quarantine", O.ORDER_REJECTS_SQL),
], ids=lambda x: x if isinstance(x, str) and " " not in x else "")
def test_published_tables_hold_the_result_also_after_a_rerun(spark, odd, job, table, sql):
    root = tempfile.mkdtemp(prefix="stored-", dir="/tmp")
    given = spark.read.parquet(table_path(odd, table)).count() if "quarantine" not in table else None
    for _ in range(2):
        returned = job(spark, odd, root)
        assert_same_rows(returned.collect(), expected(odd, sql), ())
        stored = TableStore(spark, root).read(table)
        assert stored.count() == returned.count()
        if given is None:
            assert "src" in stored.columns and "src" not in returned.columns
    if table == "kpi_staging":
        assert stored.columns == list(kpi.STAGING_COLUMNS)
    if given is not None:
        assert spark.read.parquet(table_path(odd, table)).count() == given


def test_lookup_returns_a_row_only_while_the_gate_is_open(spark):
    registry = spark.createDataFrame([("a", "{}"), ("b", None)], "etl_name string, input string")
    assert [tuple(r) for r in registry_jobs.gated_lookup(registry, True, "a").collect()] == [("a", "{}")]
    assert registry_jobs.gated_lookup(registry, False, "a").collect() == []
    assert registry_jobs.gated_lookup(registry, True, "c").collect() == []
