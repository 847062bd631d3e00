"""A store built from CSV exports, changed batch by batch, and moved to a newer build."""

from __future__ import annotations

import os

import pytest

import sql_check
from quire.sources import tables

EXPORTS = {"entries": tables.CORPUS_HEADERS, "aliases": tables.ALIAS_HEADERS,
           "institutions": tables.INSTITUTION_HEADERS}


def _rows(df):
    return sorted(sql_check.spark_rows(df), key=repr)


def _export(scratch: str, rows: str, line_end: str = "\n") -> str:
    path = os.path.join(scratch, "aliases.csv")
    header = "extra,orig_Settlement,repository H-ID,orig_repository"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("﻿" + header + line_end + rows)
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_survives_as_it_is(spark, scratch, line_end):
    # Texts made up for the test: whatever a field of an export may hold.
    texts = ["a\nb", "a\r\nb", "a\rb", ' "q", \\ ', "\\", "007", "None", "True", "\t", "é "]
    quoted = "".join(f'"","x",1,"{text.replace(chr(34), 2 * chr(34))}"{line_end}' for text in texts)
    path = _export(scratch, quoted + f"z,,2,{line_end}", line_end)
    rows = tables.read_aliases_csv(spark, path).collect()
    assert [r.raw_repository for r in rows] == [*texts, None]
    assert [(r.repo_id, r.raw_settlement) for r in rows[-2:]] == [(1, "x"), (2, None)]


def test_a_csv_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, scratch):
    # Made up for the test: fields with line breaks, quotes and commas, one longer than several blocks.
    texts = [f'{i} "q",\n"\n,{"x" * (i % 90)}\n' for i in range(400)] + ["long\n" * 2000, 'a "b" c']
    rows = "".join(f'5" high,"{i}\n",{i},"{text.replace(chr(34), 2 * chr(34))}"\n'
                   for i, text in enumerate(texts))
    path = _export(scratch, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    try:
        table = tables.read_aliases_csv(spark, path)
        assert table.rdd.getNumPartitions() > 10
        found = {r.repo_id: (r.raw_settlement, r.raw_repository) for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i: (f"{i}\n", text) for i, text in enumerate(texts)}
