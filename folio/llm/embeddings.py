"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random to eight dimensions and rounds them to points of
the E8 lattice. A vector is filed under its nearest cell and three neighbouring ones, so close
vectors that fall on two sides of a border still meet. A cell also holds vectors that are far apart. A
sketch of each vector, the signs of some random projections, tells most of them apart, so that only vectors with a
likely neighbour are sent on. These are compared by cosine, and those that reach the threshold are linked to groups.

The links of a vector are then counted inside its group, against every member. A group whose
members all lie within half the threshold's angle of one of them is linked throughout, and its
size is the answer; others are compared in blocks. No pair is ever written out. Exact copies are
one vector from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.lattice import nearest_cells
from folio.llm.tables import table
from folio.operators.components import connected_components
from folio.session import work_dir

THRESHOLD = 0.9
# Narrower cells hold fewer chance neighbours and need more tables. With these, none of 48,000
# random pairs at cosines of 0.90 to 0.92 failed to share a cell; with half the tables 1 in 1,200 did.
TABLES, PROBES, CELL_WIDTH = 40, 3, 1.0
# At a cosine of 0.9 about 18 of the signs differ, and more than 44 in one of a billion pairs; of unrelated vectors, 64.
SIGNS, MOST_UNLIKE = 128, 44
# Cells with more vectors are sent on whole, since comparing their sketches would cost more than it saves.
CROWDED = 4096
# Vectors of a cell or group that are compared at once; larger ones are compared block by block.
BLOCK = 1024

FILED = ["node", "cell", "signs", "more_signs"]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Dividing by the largest part first keeps the squares of tiny and huge vectors in range.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _file_in_cells(tables: int, probes: int, width: float, seed: int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, vector = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            lengths = vector.value_lengths().to_numpy(zero_copy_only=False)
            for d in np.unique(lengths):
                rows = np.nonzero(lengths == d)[0]
                unit = _matrix(vector.take(pa.array(rows)))
                signs = np.packbits(unit @ np.random.default_rng([seed, int(d), tables]).normal(size=(d, SIGNS)) > 0, axis=1).view(np.int64)
                sketch = [pa.array(np.repeat(half, 1 + probes)) for half in signs.T]
                draw = np.random.default_rng([seed, int(d)])
                for t in range(tables):
                    spread, shift = draw.normal(size=(d, 8)) / width, draw.uniform(0, 2, 8)
                    points = nearest_cells(unit @ spread + shift, probes)
                    mix = np.random.default_rng([seed, int(d), t]).integers(1, 1 << 62, 8, np.int64) | 1
                    key = ((points * mix).sum(axis=2) ^ (points * np.roll(mix, 3)).sum(axis=2) >> 17) + t
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(node[rows], 1 + probes)), pa.array(key.ravel()), *sketch], names=FILED)

    return cells


def _likely_neighbours(most_unlike: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows in order of their cells, those whose sketch is like that of another vector in the cell."""

    def near(node: np.ndarray, cell: np.ndarray, signs: np.ndarray) -> np.ndarray:
        starts = np.nonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))[0]
        sizes = np.diff(starts, append=len(cell))
        keep, longest = np.repeat(sizes > CROWDED, sizes), int(sizes[sizes <= CROWDED].max(initial=1))
        # Every row with the one that comes so many places behind it, as long as some cell has as many.
        at = np.nonzero(np.repeat(sizes > 1, sizes) & ~keep)[0]
        for behind in range(1, longest):
            at = at[at + behind < len(cell)]
            at = at[cell[at] == cell[at + behind]]
            unlike = np.bitwise_count((signs[at] ^ signs[at + behind]).view(np.uint64)).sum(axis=1)
            like = at[(unlike <= most_unlike) & (node[at] != node[at + behind])]
            keep[like] = keep[like + behind] = True
        return keep

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append([c.to_numpy() for c in batch.columns])
            if not held or (batch is not None and (sum(len(h[0]) for h in held) < 100_000 or held[0][1][0] == held[-1][1][-1])):
                continue
            node, cell, *signs = (np.concatenate(c) for c in zip(*held))
            # The last cell may go on in the next batch.
            end = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            keep = near(node[:end], cell[:end], np.stack(signs, axis=1)[:end])
            yield pa.RecordBatch.from_arrays([pa.array(node[:end][keep]), pa.array(cell[:end][keep])], names=FILED[:2])
            held = [[c[end:] for c in (node, cell, *signs)]]

    return select


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        turns = np.nonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0))[0] + 1
        if held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *turns], [*turns, batch.num_rows]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _link_cells(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links each vector to the first of those it is connected to within its cell."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for run in _runs(batches, 3):
            node = run["node"].to_numpy()
            unit = _matrix(run["vector"].combine_chunks())
            near = unit @ unit.T >= threshold
            if near.sum() > len(node):
                first = np.arange(len(node))
                while (lower := np.where(near, first, len(node)).min(axis=1)).tolist() != first.tolist():
                    first = np.minimum(lower, first)
                linked = first != np.arange(len(node))
                left.append(node[linked])
                right.append(node[first[linked]])
            if len(left) > 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], names=["left", "right"])
                left, right = [], []
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], names=["left", "right"])

    return link


def _count_links(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For the vectors that ask, how many of those that answer reach the threshold, copies included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, 3):
            asks = run["asks"].to_numpy()
            unit = _matrix(run["vector"].combine_chunks())
            found = (unit[asks] @ unit[~asks].T >= threshold) @ run["copies"].to_numpy()[~asks]
            yield pa.RecordBatch.from_arrays([pa.array(run["node"].to_numpy()[asks]), pa.array(found.astype(np.int64))], names=["node", "found"])

    return count


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    """(left, right) links that connect all vectors found within the threshold of each other."""
    filed = (
        nodes.select("node", "vector").mapInArrow(_file_in_cells(TABLES, PROBES, CELL_WIDTH), ", ".join(f"{c} long" for c in FILED))
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(_likely_neighbours(MOST_UNLIKE), "node long, cell long").distinct().checkpoint()
    )
    shared = filed.groupBy("cell").count().filter("count > 1").select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    # Each block of a crowded cell meets each other one; a usual cell is a single block.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (
        filed.join(shared, "cell").select("cell", "node", _block("blocks").alias("own"), meets.alias("other"))
        .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    )
    return (
        met.join(nodes.select("node", "vector"), "node").select("cell", "low", "high", "node", "vector")
        .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "node")
        .mapInArrow(_link_cells(threshold), "left long, right long").distinct()
    )


def _counted(grouped: DataFrame, threshold: float) -> DataFrame:
    """(node, found): how many vectors reach the threshold with each, itself and copies included."""
    first = grouped.filter("node = label").select("label", F.col("vector").alias("centre"))
    # Two vectors within half the angle of a third are within the whole angle of each other.
    half = sqrt((1 + threshold) / 2) + 1e-9
    sizes = (
        grouped.join(first, "label").groupBy("label")
        .agg(F.min(_cosine("vector", "centre")).alias("apart"), F.sum("copies").alias("total"), F.ceil(F.count("node") / BLOCK).alias("blocks"))
    )
    placed = grouped.join(sizes, "label")
    tight = placed.filter(F.col("apart") >= half).select("node", F.col("total").alias("found"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    loose = placed.filter(F.col("apart") < half).select("label", "node", "vector", "copies", _block("blocks").alias("own"), other)
    asking = loose.select("label", F.col("own").alias("q"), F.col("other").alias("r"), "node", F.lit(True).alias("asks"), "copies", "vector")
    answering = loose.select("label", F.col("other").alias("q"), F.col("own").alias("r"), "node", F.lit(False).alias("asks"), "copies", "vector")
    compared = (
        asking.unionByName(answering).repartition("label", "q", "r").sortWithinPartitions("label", "q", "r")
        .mapInArrow(_count_links(threshold), "node long, found long").groupBy("node").agg(F.sum("found").alias("found"))
    )
    return tight.unionByName(compared)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors within the threshold), component_id (the
    smallest vec_id that links lead to, its own included) and kept (whether that is its own).

    A vector that is NULL, empty or zero, or has a NULL or non-finite part, links with nothing, as
    does a NULL vec_id. Vectors of different lengths do not link."""
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    is_sound = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    sound = rows.filter(is_sound)
    nodes = sound.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("vec_id").alias("copies")).checkpoint()
    groups = connected_components(_links(nodes, threshold), "left", "right")
    counted = _counted(nodes.join(groups, "node"), threshold)
    found = (
        nodes.join(groups, "node", "left").join(counted, "node", "left")
        .select("vector", F.coalesce("label", "node").alias("label"), (F.coalesce("found", "copies") - 1).alias("links"))
    )
    linked = sound.join(found, "vector").select("vec_id", "links", "label")
    alone = rows.filter(~is_sound).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("label"))
    return linked.unionByName(alone).select("vec_id", F.col("links").alias("n_links"), F.col("label").alias("component_id"), (F.col("vec_id") == F.col("label")).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, base_dir, "embeddings"))
