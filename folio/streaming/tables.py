"""The log of a feed's events, each once, kept up by streaming micro-batches.

Each micro-batch writes its rows into its own folder ``batch=<id>``; a replayed batch (after a
restart) rewrites the same folder. When the stream has stopped, the batches that are new go into the
log, which is dealt into parts by neighbouring ids. Since new events have new ids, few parts are
read and written again, and readers find every event once, without a shuffle of the whole log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from folio.sources.releases import current_release, new_folder, switch

BATCH, PART = "batch", "part"
# The ids are cut into runs of this length, which are dealt to the parts in turn.
RUN, PARTS = 1 << 20, 1024
# Under this name a release of the log names the last batch that went into it.
MERGED = "merged"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def init_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create the table with no rows so it can be read before the first batch arrives."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH}=-1")


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])
    return spark.read.schema(full).parquet(path)


def part_of(event_id: str, run: int, parts: int) -> Column:
    return F.coalesce(F.pmod(F.floor(F.col(event_id) / run), F.lit(parts)), F.lit(0)).cast("int")


def merge_batches(spark: SparkSession, batches: str, log: str, schema: StructType, once: Callable[[DataFrame], DataFrame],
                  event_id: str = "Event_ID", run: int = RUN, parts: int = PARTS) -> DataFrame:
    """Take the batches that are not yet in the log into it, and return the log.

    ``once`` reduces copies of an event to one row. It must give the same for rows that it has already reduced,
    and only look at rows of one id at a time. Readers see a merge whole or not at all, and one that was stopped runs again."""
    _, tables = current_release(spark, log)
    merged = int(tables.get(MERGED, ["-1"])[0])
    part = part_of(event_id, run, parts)
    new = read_all(spark, batches, schema).filter(F.col(BATCH) > merged)
    touched = {r[0]: r[1] for r in new.groupBy(part).agg(F.max(BATCH)).collect()}
    if touched:
        folder, rows = new_folder(log), new.drop(BATCH)
        before = [path for p in touched for path in tables.get(f"{PART}={p}", [])]
        if before:
            rows = rows.unionByName(spark.read.schema(schema).parquet(*before))
        once(rows).withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        tables |= {f"{PART}={p}": [f"{folder}/{PART}={p}"] for p in touched} | {MERGED: [str(max(touched.values()))]}
        switch(spark, log, tables)
    folders = [path for name, found in tables.items() if name.startswith(f"{PART}=") for path in found]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
