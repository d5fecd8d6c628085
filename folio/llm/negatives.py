"""Hard negatives for contrastive training, scored by the method of the Four Russians.

For an anchor, a hard negative is a vector of another label that scores nearly as high as a positive, one of
the anchor's own label. Scores are exact inner products of whole numbers. A table per anchor holds the sums of
every subset of eight of its dimensions. A candidate is stored as bit planes, one byte for eight dimensions, so
each byte looks up a sum, and the sums of a plane are shifted by its place and added up.

Candidates are dealt to parts of bounded size, and each part sees all anchors. The first search finds
each anchor's positives, the second the negatives below them. A part returns the first few of
each search, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.tables import table
from folio.session import work_dir

# Vectors of a part; a part of 64 dimensions takes about 20 MB. Every anchor is sent to every part.
PART_VECTORS, LEAST_VECTORS = 250_000, 4_000
# Anchors scored together and candidates scored at once, so that tables and sums stay in the processor's cache.
ANCHORS, ROWS = 32, 2048
SCALE, LARGEST = 256, 1 << 25


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers, 256 to the unit, with zeros up to a multiple of eight dimensions."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    numbers = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 8)))


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """(plane, group of eight dimensions, vector) as bytes. The last plane holds the signs."""
    planes = int(np.abs(numbers).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((numbers >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of the dimensions of each group that the bits of the subset name."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(anchor, vector): exact inner products."""
    found = np.empty((sums.shape[2], planes.shape[2]), np.int64)
    for start in range(0, planes.shape[2], ROWS):
        total = 0
        for b, plane in enumerate(planes[:, :, start : start + ROWS]):
            looked_up = sum(group.take(subset, axis=0) for group, subset in zip(sums, plane))
            total = total - (looked_up << b) if b == len(planes) - 1 else total + (looked_up << b)
        found[:, start : start + ROWS] = total.T
    return found


def _first(score: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    places = np.nonzero(among)[0]
    if len(places) > k:
        places = places[score[places] >= np.partition(score[places], -k)[-k]]
    return places[np.argsort(-score[places], kind="stable")][:k]


class _Part:
    """The candidates of one part, in order of their ids."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        ids = rows["vec_id"].to_numpy()
        once = np.concatenate([[True], ids[1:] != ids[:-1]])
        self.ids, self.labels = ids[once], rows["label"].to_numpy()[once]
        self.planes = bit_planes(whole_numbers(rows["vector"].combine_chunks().filter(pa.array(once))))

    def search(self, anchors: pa.RecordBatch, k: int, percent: int) -> Iterator[tuple]:
        """(anchor, ceiling, vec_id, score). Without ceilings, the first of the anchor's own label; else, for each
        ceiling, the first of other labels from ``percent`` of it up to it."""
        ids, labels, ceilings = (anchors[c].to_pylist() for c in ("vec_id", "label", "ceilings"))
        for score, anchor, label, tops in zip(scores(subset_sums(whole_numbers(anchors["vector"])), self.planes), ids, labels, ceilings):
            own = self.labels == label
            for top in [None] if tops is None else tops:
                among = own & (self.ids != anchor) if top is None else ~own & (100 * score >= percent * top) & (score <= top)
                for at in _first(score, among, k):
                    yield anchor, top, int(self.ids[at]), int(score[at])


FOUND = "anchor_id long, ceiling long, vec_id long, score long"


def _search(candidates: DataFrame, anchors: DataFrame, parts: int, k: int, percent: int) -> DataFrame:
    """The first ``k`` answers to each question of ``anchors`` (vec_id, label, vector, ceilings) over all candidates."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, part = None, [], None
        for batch in batches:
            keys = list(zip(*[batch.column(i).to_pylist() for i in range(3)]))
            turns = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for start, end in zip([0, *turns], [*turns, len(keys)] if keys else []):
                if keys[start][:2] != at:
                    at, waiting, part = keys[start][:2], [], None
                rows = batch.slice(start, end - start)
                if not keys[start][2]:
                    waiting.append(rows)
                    continue
                if waiting:
                    part, waiting = _Part(waiting), []
                for some in range(0, len(rows) if part else 0, ANCHORS):
                    if found := list(part.search(rows.slice(some, ANCHORS), k, percent)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=[c.split()[0] for c in FOUND.split(", ")])

    columns = [F.size("vector").alias("dimensions"), "asks", "vec_id", "label", "vector", "ceilings"]
    dealt = candidates.withColumns({"asks": F.lit(False), "ceilings": F.lit(None).cast("array<long>")}).select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), *columns)
    asking = anchors.withColumn("asks", F.lit(True)).select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), *columns)
    met = dealt.unionByName(asking).repartitionById(parts, "part").sortWithinPartitions("part", "dimensions", "asks", "vec_id", "label", "vector")
    best = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "vec_id")
    return met.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor``.

    An anchor's positives are the highest scores of its label, and a positive's negatives the highest of other labels that
    reach ``percent`` of its score and do not exceed it; of equal scores the smaller id comes first. An anchor may have fewer, or
    none. Rows without an id, label or vector, or with a NULL or non-finite component, take no part. Vectors of different
    lengths do not meet. An id that is there twice counts once, with its lesser label. Components beyond 2**17 count as that."""
    spark = vectors.sparkSession
    work_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(is_anchor.alias("is_anchor"), F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("vector"))
    sound = named.dropna(subset=["vec_id", "label", "vector"]).filter(finite & (F.size("vector") > 0))
    count = sound.count()
    parts = max(ceil(count / PART_VECTORS), min(ceil(count / LEAST_VECTORS), spark.sparkContext.defaultParallelism), 1)
    anchors = sound.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()

    own = _search(sound.drop("is_anchor"), anchors.withColumn("ceilings", F.lit(None).cast("array<long>")), parts, positives, percent)
    chosen = own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    ceilings = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("ceilings"))
    others = _search(sound.drop("is_anchor"), anchors.join(ceilings, "vec_id"), parts, negatives, percent)
    return chosen.join(others.withColumnRenamed("ceiling", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
