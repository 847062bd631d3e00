"""Readers for the catalogue's input tables, in Parquet or as the original CSV files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.sources.records import csv_rows

# Header names of the original CSV exports, mapped to our column names.
CORPUS_HEADERS = {
    "row_id": "row_id", "repository": "raw_repository", "Settlement": "raw_settlement",
    "idno": "idno", "Shelfmark": "shelfmark", "TRI": "title", "Digitisation": "digitisation",
    "ToCheck": "to_check", "collection": "collection",
}
ALIAS_HEADERS = {
    "repository H-ID": "repo_id", "orig_repository": "raw_repository",
    "orig_Settlement": "raw_settlement",
}
INSTITUTION_HEADERS = {
    "repository H-ID": "repo_id", "institutional name": "institution",
    "City (Place) H-ID": "city_id", "Place name": "city", "Country": "country",
    "GeoNames ID": "geonames_id", "VIAF identifier": "viaf_id",
    "Biblissima Identifier": "biblissima_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a table inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from a data folder with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def _read_csv(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header names of a CSV export and its rows, every column as text.

    A row with more or fewer fields than the header stops the job that reads it.
    Fields may hold line breaks; large files are still read by many tasks.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ValueError(f"CSV file {path} is empty")
    returns = first[0].endswith("\r")
    options = {"escape": '"', "mode": "FAILFAST", "multiLine": "true",
               # A guessed line end would be put in place of the line breaks inside fields.
               "lineSep": "\r\n" if returns else "\n"}
    header = [(name or "").lstrip("\ufeff") for name in
              spark.read.options(**options).csv(path).first()]
    # Files that name their columns in another order than the first one are refused.  Names
    # that differ only in case are told apart by place, which this check cannot do.
    names = [name.lower() for name in header]
    row = csv_rows(spark, path, names if len(set(names)) == len(names) else None)
    if returns:
        row = row.select(F.regexp_replace("row", "\r\\z", "").alias("row"))
    fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
    return header, row.select(F.from_csv("row", fields.simpleString()[7:-1].replace(":", " "), options)
                              .alias("fields")).select("fields.*")


def _typed(text: Column, header: str, dtype: T.DataType) -> Column:
    """Text as ``dtype``; text that is not such a value stops the job that reads it."""
    if dtype == T.StringType():
        return F.nullif(text, F.lit(""))
    value = text.try_cast(dtype)
    problem = F.concat(F.lit(f"column {header} holds "), text)
    return F.when(F.trim(text) == "", None).when(text.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(problem).cast(dtype))


def _read_export(spark: SparkSession, path: str, headers: dict[str, str],
                 target: T.StructType) -> DataFrame:
    """A CSV export with its columns found by header name; '' and NULL are both NULL."""
    found, rows = _read_csv(spark, path)
    missing = [header for header in headers if header not in found]
    if missing:
        raise ValueError(f"CSV file {path} lacks columns {missing}")
    rows = rows.toDF(*[f"_{i}" for i in range(len(found))])
    source = {name: header for header, name in headers.items()}
    return rows.select(*[
        (_typed(F.col(f"_{found.index(source[f.name])}"), source[f.name], f.dataType)
         if f.name in source else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def read_entries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw corpus CSV; the nine columns used are kept as text."""
    return _read_export(spark, path, CORPUS_HEADERS, schemas.ENTRIES)


def read_aliases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the alias CSV (typed institution and town to authority id)."""
    return _read_export(spark, path, ALIAS_HEADERS, schemas.ALIASES)


def read_institutions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the authority list CSV; the VIAF id stays text (it exceeds a long)."""
    return _read_export(spark, path, INSTITUTION_HEADERS, schemas.INSTITUTIONS)


def write_csv_export(table: DataFrame, path: str, headers: dict[str, str],
                     byte_order_mark: bool = False) -> None:
    """Write a table as CSV files under the header names of the original exports.

    Columns without such a name keep their own.  NULL becomes an empty field,
    all other text is kept as it is.  Spreadsheet programs read UTF-8 for
    certain only after a byte-order mark.
    """
    of = {name: header for header, name in headers.items()}
    names = [of.get(name, name) for name in table.columns]
    if byte_order_mark:
        names[0] = "\ufeff" + names[0]
    (table.select(*[F.col(name).cast("string") for name in table.columns]).toDF(*names).write
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists").csv(path))
