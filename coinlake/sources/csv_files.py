"""The raw zone as CSV files: readers and writers with the options free text needs.

Metadata descriptions hold commas, doubled quotes and line breaks, so metadata files are
read with ``multiLine`` and ``"`` as the escape character. Writers keep surrounding spaces,
keep microseconds, write NULL as an empty field and the empty string as ``""``; the
readers give those back as NULL and the empty string, so files round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from coinlake import schemas

# Marker that no landed field holds; only an unquoted empty field becomes NULL on read.
_NULL_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _reader(spark: SparkSession, schema: StructType, multiline: bool):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )


def read_meta_csv(spark: SparkSession, path: str, schema: StructType = schemas.RAW_META) -> DataFrame:
    """The metadata CSV: ten string columns; only empty fields are missing."""
    return _reader(spark, schema, multiline=True).csv(path)


def read_prices_csv(spark: SparkSession, path: str, currency: str = "usd", *carried: str) -> DataFrame:
    """A folder of per-coin price CSVs as one table of strings, with further columns ``carried``.

    Headers are checked against the declared names, so a file with swapped columns or another
    currency fails instead of loading values under the wrong names.
    """
    schema = StructType([StructField(name, StringType()) for name in (*schemas.price_csv_columns(currency), *carried)])
    return (
        _reader(spark, schema, multiline=False)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_trends_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of per-keyword trend CSVs; the first column is the unnamed row index."""
    return _reader(spark, schemas.RAW_TRENDS_CSV, multiline=False).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Header CSV with quoted free text; one folder per value of ``partition_by``.

    The target folder must not exist yet: an export never deletes files it did not make.
    """
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
