"""Toxicity scores by gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are rates, so a long text is judged like a short one: how dense it is in
words of two lexicons, how often a second-person pronoun stands near such a word, and the rates
of capitals, of exclamation and question marks, and of obfuscated words such as ``id1ot``.

One lexicon is a plain list of insults. The other is learned: the words that labelled toxic
texts hold far more often than others. Trees and calibration are fitted on different labelled
texts, so that a score can be read as a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import in_fold, table

# Insults and their common forms.
INSULTS = frozenset(
    "asshole bastard bitch clown coward cretin crap damn disgusting dumb dumbass fool freak fuck fucking garbage hate "
    "idiot idiotic idiots imbecile jerk kill liar loser losers moron moronic morons pathetic pig pigs retard "
    "rubbish scum scumbag shit shut slut stupid sucker trash ugly useless vermin whore worthless".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur ye du dich dir dein deine tu te toi ton ta tes vous votre usted tus ti".split())
# Signs that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = ("insults", "learned", "near_you", "capitals", "shouts", "disguised", "any_insult", "any_learned")
# Labelled texts that the model is fitted on.
SAMPLE = 12_000
LEXICON_SIZE = 150
NEAR = 3


def undisguised(word: str) -> str:
    """A word with signs in the place of letters turned back and separators dropped."""
    return re.sub(r"[\W\d_]+", "", word.translate(DISGUISES))


def measures(text: str | None, learned: frozenset[str]) -> list[float]:
    """The features of a text, in the order of FEATURES; all zero without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    insults = learned_hits = near = disguised = 0
    last_you = last_hit = -NEAR - 1
    for i, raw in enumerate(words):
        word = raw.lower()
        if not word.isalpha():
            word = word.strip(".,;:!?\"'()[]")
            if not word.isalpha():
                plain = undisguised(word)
                if plain in INSULTS or plain in learned:
                    disguised += 1
                word = plain
        hit = word in INSULTS
        if word in learned:
            learned_hits += 1
            hit = True
        if hit:
            insults += word in INSULTS
            near += i - last_you <= NEAR
            last_hit = i
        elif word in SECOND_PERSON:
            near += i - last_hit <= NEAR
            last_you = i
    n = len(words)
    return [
        1000 * insults / n, 1000 * learned_hits / n, 1000 * near / n,
        sum(map(str.isupper, words)) / n, (text.count("!") + text.count("?")) / n, 1000 * disguised / n,
        float(min(insults, 3)), float(min(learned_hits, 3)),
    ]


def _texts_with_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a word stands."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({w.strip(".,;:!?\"'()[]") for w in text.lower().split()})
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], names=["word", "clean", "toxic"]
        )


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """The words most telling of toxic texts: in at least five of them and in a much larger share
    of them than of the others."""
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return frozenset()
    rate = ((F.col("toxic") + 0.5) / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean)
    words = (
        sample.select("text", "toxic").mapInArrow(_texts_with_word, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= 5) & (F.length("word") > 1)).withColumn("rate", rate).filter("rate > 4")
        .orderBy(F.desc(F.col("toxic") * F.log("rate")), "word").limit(size)
    )
    return frozenset(r.word for r in words.collect())


def with_features(docs: DataFrame, learned: frozenset[str]) -> DataFrame:
    """Replaces ``text`` by ``features``, keeping the other columns."""
    rest = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(x.as_py(), learned) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(found, pa.list_(pa.float64()))], names=[*rest, "features"])

    schema = docs.select(*rest, F.array(F.lit(0.0)).alias("features")).schema
    return docs.mapInArrow(measure, schema)


class ToxicityModel:
    """A lexicon, trees and a calibration curve; without labels of both kinds, every score is 0."""

    def __init__(self, learned: frozenset[str], trees: GBTClassificationModel | None, curve: IsotonicRegressionModel | None):
        self.learned, self.trees, self.curve = learned, trees, curve

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: doc_id and score, from 0 to 1. A NULL or empty text has a score too."""
        rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        if self.trees is None:
            return rows.select("doc_id", F.lit(0.0).alias("score"))
        return _calibrated(_raw(self.trees, with_features(rows, self.learned)), self.curve)


def _raw(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    vectors = measured.withColumn("features", array_to_vector("features"))
    return trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])


def _calibrated(raw: DataFrame, curve: IsotonicRegressionModel) -> DataFrame:
    """Reads the curve at each raw score, between its points by a straight line."""
    at, value = curve.boundaries.toArray(), curve.predictions.toArray()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.clip(np.interp(batch.column(1).to_numpy(zero_copy_only=False), at, value), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    return raw.select(F.col("doc_id").cast("long").alias("doc_id"), "raw").mapInArrow(read, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learns from documents (doc_id, text) and their labels (doc_id, toxic); of more than about
    ``sample`` labels a part is taken by a hash of the id. A NULL text or label teaches nothing."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().filter("toxic in (0, 1)")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    few = known.filter(draw < min(1.0, sample / max(known.count(), 1)))
    # The sample's size bounds the broadcast, so the documents are read in place.
    chosen = docs.select("doc_id", "text").dropna().join(F.broadcast(few), "doc_id").checkpoint()
    learned = learn_lexicon(chosen)
    measured = with_features(chosen, learned).withColumn("calibrate", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).coalesce(2).checkpoint()
    if measured.filter("not calibrate").select("toxic").distinct().count() < 2 or measured.filter("calibrate").isEmpty():
        return ToxicityModel(learned, None, None)
    train = measured.filter("not calibrate").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(train)
    held = _raw(trees, measured.filter("calibrate")).select(F.col("toxic").cast("double").alias("label"), F.col("raw").alias("features"))
    return ToxicityModel(learned, trees, IsotonicRegression().fit(held))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document. A fifth of the documents is held out of the labels, so that
    the scores can be tested on it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic")
    scores = fit(docs, labels.filter(~in_fold("doc_id", 5, 0))).score(docs)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
