"""Reading the text tables and helpers that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents of one fold, dealt by the CRC of their id's decimal text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def encoded(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column, one at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()
