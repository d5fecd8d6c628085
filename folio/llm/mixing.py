"""Mixing sources to target weights.

Each source gets a share of all words by its weight. Its documents are repeated at the rate that
fills the share: the whole part of the rate gives every document that many copies, and the rest is
the probability of one more copy, drawn by a hash of the document. So nothing depends on
partitions or reruns. Of a few seeds, each source takes the one whose draw comes nearest to its target,
since a few very long documents could otherwise miss it by far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.tables import table
from folio.session import work_dir

# No document is repeated more often than this.
MOST_COPIES = 3
SEEDS = 32
WORD = r"[^\x20\x09-\x0D]+"
# One short row per source goes to every task up to this number of sources; beyond it, rows meet by a shuffle.
BROADCAST_SOURCES = 100_000


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _extra(key: Column, seed: Column) -> Column:
    """Whether a document has one more copy: a number from 0 to 1, drawn by its key and the seed, below the fraction."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(1 << 53) < F.col("__fraction")


def source_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight) with the column target: the words that each source gives to the mix.

    The targets share the size of all sources by weight. None is above ``most`` times its source's size; what
    such a source leaves is shared by the others. A source without a positive weight gives nothing."""
    room = most * F.col("source_size")
    weighed = F.col("weight") > 0
    # Sources fill up in this order. Before each, the rest of the words is shared by the rest of the weights. This level
    # rises while sources are filled that lie below it and falls afterwards, so the highest one is the right one.
    before = Window.partitionBy(~weighed).orderBy(F.try_divide(room, F.col("weight")), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything, weights = (F.sum(x).over(Window.partitionBy(F.lit(1))) for x in (F.col("source_size"), F.when(weighed, F.col("weight")).otherwise(0)))
    level = F.try_divide(everything - F.coalesce(F.sum(room).over(before), F.lit(0.0)), weights - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", F.coalesce("weight", F.lit(0)).cast("double"))
        .withColumn("level", F.when(weighed, level)).withColumn("level", F.max("level").over(Window.partitionBy(F.lit(1))))
        .withColumn("target", F.when(weighed, F.least(F.col("level") * F.col("weight"), room)).otherwise(0.0)).drop("level")
    )


def _meet(rows: DataFrame, source: str, rates: DataFrame) -> DataFrame:
    small = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    return rows.join(small, rows[source].eqNullSafe(small["__source"]))


def _rates(docs: DataFrame, weights: DataFrame, doc_id: str, text: str, source: str, most: float) -> DataFrame:
    """For each source: its name and size, its target, the copies of all its documents, the fraction of
    them with one more, and the seed to draw these by."""
    work_dir(docs.sparkSession)
    drawn = docs.select(F.col(source).alias("source"), _size(text).alias("size"), F.xxhash64(doc_id, text).alias("key")).checkpoint()
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy(F.col("source").alias("__source")).agg(F.max("weight").alias("weight"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = (
        source_targets(sizes.join(given, sizes["source"].eqNullSafe(given["__source"]), "left").drop("__source"), most)
        .select(F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
                F.floor(rate).alias("__times"), (rate - F.floor(rate)).alias("__fraction")).checkpoint()
    )
    extra = [F.sum(F.when(_extra(F.col("key"), F.lit(seed)), F.col("size")).otherwise(0)).alias(str(seed)) for seed in range(SEEDS)]
    off = [F.struct(F.abs(F.col(str(seed)) - F.col("wanted")).alias("by"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    return (
        _meet(drawn, "source", rates).groupBy(*rates.columns).agg(*extra)
        .withColumn("wanted", F.col("__fraction") * F.col("__source_size"))
        .select(*rates.columns, F.least(*off)["seed"].alias("__seed")).checkpoint()
    )


def _copies(doc_id: str, text: str) -> Column:
    return F.col("__times") + _extra(F.xxhash64(doc_id, text), F.col("__seed")).cast("long")


def plan_mixture(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", most: float = MOST_COPIES) -> DataFrame:
    """One row per document: doc_id, size (words), source_size and target (words of its source, before and
    in the mix) and copies (how often it is in the mix, possibly never).

    ``weights`` has one row (source, weight) for each source that takes part. A NULL source is a source, and a NULL or
    empty text has no words. Rows with equal id and text have equal copies; an empty table gives no rows."""
    rates = _rates(docs, weights, doc_id, text, source, most)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    return _meet(rows, "source", rates).select(
        "doc_id", _size("text").alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"), _copies("doc_id", "text").alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", most: float = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each document with its own columns, as often as ``plan_mixture`` says."""
    met = _meet(docs, source, _rates(docs, weights, doc_id, text, source, most))
    times = _copies(doc_id, text)
    return met.filter(times > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), times))).select(*[met[c] for c in docs.columns])


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Weights dealt to the sources in the order of their names, NULL last, and again from the first when used up."""
    turn = (F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col(source).asc_nulls_last())) - 1) % len(weights)
    return docs.select(source).distinct().select(F.col(source).alias("source"), F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, base_dir, "documents")
    plan = plan_mixture(docs, weights_in_turn(docs))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
