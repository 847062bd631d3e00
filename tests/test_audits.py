"""Audits of sources, aliases and works against their SQL statements."""

from __future__ import annotations

import pytest

import sql_check
from quire import schemas
from quire.operators import audit
from quire.plans import auditing


@pytest.mark.parametrize("job, sql", [
    (auditing.citation_sources_by_institution, auditing.CITATION_SOURCES_SQL),
    (auditing.alias_coverage_by_town, auditing.ALIAS_COVERAGE_SQL),
    (auditing.work_witnesses, auditing.WORK_WITNESSES_SQL),
])
def test_audit_equals_its_sql(spark, small_dir, job, sql):
    sql_check.assert_same(job(spark, small_dir), sql_check.connect(small_dir), sql)


def test_lines_stay_in_place_when_few_are_repeated(spark):
    rows = [tuple(f"{c} {i % 50}" for c in schemas.ENTRY_COLUMNS) for i in range(51)]
    found = audit.duplicate_lines(spark.createDataFrame(rows, schemas.ENTRIES))
    assert [(r.row_id, r.n) for r in found.collect()] == [("row_id 0", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_many_repeated_lines_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(audit, "broadcast_if_small", lambda df: df)
    rows = [tuple(f"{c} {i % 50}" if c != "notes" else None for c in schemas.ENTRY_COLUMNS)
            for i in range(120)]
    found = audit.duplicate_lines(spark.createDataFrame(rows, schemas.ENTRIES)).collect()
    assert sorted(r.n for r in found) == [2] * 30 + [3] * 20
