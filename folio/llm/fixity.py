"""Fixity audits of web archives with Merkle trees.

Every archive file is a tree: its records are hashed, the hashes of the records that start in one
range of offsets are hashed in order, and those of the ranges give the file's root. Two replicas
compare roots, then the ranges of the files that differ, then the records of the ranges that
differ; so a damaged record is found without looking at sound branches. There records are matched
by id and hash, not by place, since all that follow a lost or shortened record have moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import work_dir

PAGES_PER_FILE = 1000
RANGE_BYTES = 64 * 1024


def warc_records(pages: DataFrame, per_file: int = PAGES_PER_FILE) -> DataFrame:
    """Pages as WARC response records: file, offset, record. Ids that follow each other share a file;
    a page without an id goes to file ``none``. NULL addresses and bodies are empty."""
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.coalesce("html", F.lit("")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )
    name = F.coalesce(F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / per_file)), F.lit("none"))
    return pages.select(F.when(F.col("page_id").isNull(), "none").otherwise(name).alias("file"), "page_id", record.alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, page_id, hash) of records in the order of their ids; only hashes and lengths are shuffled."""
    hashed = records.select("file", "page_id", F.sha2("record", 256).alias("hash"), F.octet_length("record").cast("long").alias("bytes"))
    before = Window.partitionBy("file").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("file", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"), "page_id", "hash")


def _parents(nodes: DataFrame, *keys: str) -> DataFrame:
    """The hash over the ordered hashes of each node's children."""
    return nodes.groupBy(*keys).agg(F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: F.concat_ws(":", x["at"], x["hash"])), "\n"), 256).alias("hash"))


def _differing(ours: DataFrame, theirs: DataFrame, *keys: str) -> DataFrame:
    """Keys whose hashes differ or that one side lacks."""
    other = theirs.withColumnRenamed("hash", "other_hash")
    return ours.join(other, list(keys), "full").filter(~F.col("hash").eqNullSafe(F.col("other_hash")))


def _faults(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(file, offset, fault) of the records that are not on both sides. Those with the same id and
    hash cancel out, wherever they stand; what is left of an id is matched in order."""
    def offsets(side: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("offset")))).alias(side)

    def beyond(side: str, other: str) -> Column:
        return F.slice(side, F.size(other) + 1, F.greatest(F.size(side) - F.size(other), F.lit(0))).alias(side)

    def gathered(side: str) -> Column:
        return F.array_sort(F.flatten(F.collect_list(side))).alias(side)

    left = (
        ours.withColumn("side", F.lit("ours")).unionByName(theirs.withColumn("side", F.lit("theirs")))
        .groupBy("file", "page_id", "hash").agg(offsets("ours"), offsets("theirs")).filter(F.size("ours") != F.size("theirs"))
        .select("file", "page_id", beyond("ours", "theirs"), beyond("theirs", "ours"))
        .groupBy("file", "page_id").agg(gathered("ours"), gathered("theirs"))
        .select("file", F.explode(F.arrays_zip("ours", "theirs")).alias("at")).select("file", "at.*")
    )
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return left.select("file", F.coalesce("ours", "theirs").alias("offset"), fault.alias("fault"))


def audit_replica(ours: DataFrame, theirs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per file: file, root, replica_root (NULL where a side lacks the file) and damaged,
    the (offset, fault) of its differing records in order; the fault is changed, missing or extra.
    Offsets are our own, and the replica's for extra records. A record that only moved is sound.

    Both inputs have file, offset, page_id and hash of every record. Files without records do not appear."""
    work_dir(ours.sparkSession)
    sides = []
    for side in (ours, theirs):
        leaves = side.select("file", F.floor(F.col("offset") / range_bytes).alias("range"), "offset", "page_id", "hash").checkpoint()
        ranges = _parents(leaves.withColumn("at", F.col("offset")), "file", "range").checkpoint()
        sides.append((leaves, ranges, _parents(ranges.withColumn("at", F.col("range")), "file")))
    (our_leaves, our_ranges, our_roots), (their_leaves, their_ranges, their_roots) = sides
    files = _differing(our_roots, their_roots, "file").select("file")
    ranges = _differing(our_ranges.join(files, "file", "left_semi"), their_ranges.join(files, "file", "left_semi"), "file", "range").select("file", "range")
    records = _faults(*(leaves.join(ranges, ["file", "range"], "left_semi").drop("range") for leaves in (our_leaves, their_leaves)))
    damaged = records.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("offset", "fault"))).alias("damaged"))
    roots = our_roots.withColumnRenamed("hash", "root").join(their_roots.withColumnRenamed("hash", "replica_root"), "file", "full")
    return roots.join(damaged, "file", "left").select("file", "root", "replica_root", F.coalesce("damaged", F.expr("cast(array() as array<struct<offset: bigint, fault: string>>)")).alias("damaged"))
