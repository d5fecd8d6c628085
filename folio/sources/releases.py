"""Tables published by version, so that readers never see a half-written one.

A writer puts every table into a new folder that no reader knows. The tables of a release are then named
in one row that is appended to the catalogue. That is the only step readers notice, and it switches all
tables at once. A run that fails or is stopped before it leaves the last release as it was. Folders of older
releases stay for readers that are still at work, until the storage's own rules remove them.

One writer at a time publishes under a root; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table may lie in several folders, each written by another release.
CATALOGUE = "release long, tables map<string,array<string>>"


def _catalogue(root: str) -> str:
    return f"{root.rstrip('/')}/catalogue"


def new_folder(root: str) -> str:
    """A folder for files that no release names yet."""
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def current_release(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The number of the last release and the folders of its tables; (0, {}) before the first.

    Any error but a missing catalogue stops the caller, who would otherwise begin anew over good tables."""
    try:
        last = spark.read.schema(CATALOGUE).parquet(_catalogue(root)).agg(F.max_by(F.struct("release", "tables"), "release").alias("last")).first().last
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    return (last.release, dict(last.tables)) if last else (0, {})


def switch(spark: SparkSession, root: str, tables: Mapping[str, list[str]]) -> None:
    """Make ``tables`` the current release."""
    number, _ = current_release(spark, root)
    spark.createDataFrame([(number + 1, dict(tables))], CATALOGUE).coalesce(1).write.mode("append").parquet(_catalogue(root))


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current release by name."""
    return {name: spark.read.parquet(*folders) for name, folders in current_release(spark, root)[1].items()}


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
            check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write the tables, check what was written, and switch readers to it. Returns the tables as readers see them.

    A table may be a function of those written before it. ``check`` raises an error to keep the release back."""
    folder, written = new_folder(root), {}
    for name, table in tables.items():
        (table(written) if callable(table) else table).write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    if check:
        check(written)
    switch(spark, root, {name: [f"{folder}/{name}"] for name in tables})
    return read_release(spark, root)
