"""Reading and writing the project's tables.

Raw tables arrive as Parquet or headered CSV. Both are read with a declared schema, never
inferred, so a scan on a cluster does not touch the data twice and column pruning reaches
the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folio.sources.schemas import (
    BOOKINGS_RAW_SCHEMA,
    HOTEL_SCHEMA,
    PAYMENT_EVENTS_SCHEMA,
    RESERVATIONS_SCHEMA,
    TRANSACTIONS_RAW_SCHEMA,
)

TABLE_SCHEMAS = {
    "hotel_master": HOTEL_SCHEMA,
    "bookings_raw": BOOKINGS_RAW_SCHEMA,
    "transactions_raw": TRANSACTIONS_RAW_SCHEMA,
    "payment_events": PAYMENT_EVENTS_SCHEMA,
    "reservations": RESERVATIONS_SCHEMA,
}
# Holds the text of a CSV record that doesn't fit the header.
MALFORMED = "__malformed"


def _csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of headered CSV files as text, with a malformed one's own text in ``MALFORMED``.

    Quotes are doubled within values and values may hold line breaks, so a file is read by one
    task: large tables should come as many files."""
    texts = StructType([StructField(f.name, StringType()) for f in schema] + [StructField(MALFORMED, StringType())])
    return spark.read.schema(texts).csv(
        path, header=True, multiLine=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)


def malformed_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV records with more or fewer fields than the header: their ``Record`` text and the fields as far as they go."""
    return _csv_records(spark, path, schema).filter(F.col(MALFORMED).isNotNull()).select(F.col(MALFORMED).alias("Record"), *schema.names)


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Load a raw table with a declared schema.

    Parquet is read as stored and then projected onto the schema, so a file with extra
    columns or a different column order still gives the declared shape. CSV is read with a
    header; an empty field, quoted or not, is NULL, and ``malformed_records`` gives the records left out.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        records = _csv_records(spark, path, schema).filter(F.col(MALFORMED).isNull())
        return records.select([F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the project's tables, by name, from ``<name>.parquet`` in a folder, or else ``<name>.csv``."""
    try:
        return read_raw(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_raw(spark, table_path(base_dir, name, "csv"), TABLE_SCHEMAS[name])


def hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "hotel_master")


def bookings_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "bookings_raw")


def transactions_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "transactions_raw")


def payment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "payment_events")


def reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "reservations")


def dimension(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small dimension table from literal records (for hand-made reference data)."""
    return spark.createDataFrame(rows, schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Export a table or report as headered CSV; NULL becomes an empty field."""
    df.write.mode(mode).csv(path, header=True, compression=compression, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Publish a typed table as Parquet, replacing an earlier version by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a lazy query so SQL reports read the current base data each time they run."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
