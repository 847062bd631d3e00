"""Uniting split items, placing stray lines and importing references."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import sql_check
from quire.operators import consolidate as con
from quire.operators import merge
from quire.plans.catalogue import Catalogue
from quire.schemas import EDITABLE_FIELDS


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_united_items_are_built_as_from_their_lines(spark, request, folder):
    """Built values equal those of the lines once their institution is spelled alike."""
    cat = Catalogue.from_dir(spark, request.getfixturevalue(folder))
    united = merge.split_manuscripts(cat.groups)
    assert united.count() > 0
    lines = cat.resolved(con.LINE_COLUMNS)
    in_items = con.with_key(lines).join(
        con.with_key(cat.groups).select(*con.KEY_COLUMNS), con.KEY_COLUMNS, "left_semi")
    spelled = in_items.withColumn("raw_repository", F.when(F.col("idno").isNull(), F.col(
        "raw_repository")).otherwise("one spelling")).select(*con.LINE_COLUMNS)
    expected = con.build_items(spelled, cat.institutions)
    got = merge.merge_items(cat.built_items, united)
    values = [c for c in got.columns if c not in ("id", "finished")]
    assert sorted(sql_check.spark_rows(got.select(values)), key=repr) == \
        sorted(sql_check.spark_rows(expected.select(values)), key=repr)
