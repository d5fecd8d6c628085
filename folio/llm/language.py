"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three letters, most
frequent first; ``_`` marks a word's edge. A document is ranked the same way over the n-grams
that occur in any profile, and goes to the language whose profile has the smallest
out-of-place distance: the sum over the document's n-grams of how far each stands from its
place in the profile, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import in_fold, table

UNDETERMINED = "und"
PROFILE_LENGTH = 300
# Documents per language that a profile is learned from. A profile's head settles within a few
# hundred documents, and the bound keeps the learning step the same size for any corpus.
SAMPLE_PER_LANGUAGE = 600


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, Counter())
            words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
            for word, n in Counter(words).items():
                edged = f"_{word}_"
                for size in (1, 2, 3):
                    for i in range(len(edged) - size + 1):
                        own[edged[i : i + size]] += n
        rows = [(lang, gram, n) for lang, own in counts.items() for gram, n in own.items() if gram != "_"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64())],
            names=["lang", "gram", "n"],
        )


def learn_profiles(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   per_language: int = SAMPLE_PER_LANGUAGE, length: int = PROFILE_LENGTH) -> dict[str, list[str]]:
    """Profiles by language, from about ``per_language`` documents each, chosen by a hash of the
    id. Rows with a NULL text or language teach nothing; without any rows there are no profiles."""
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in sorted(sizes.items()) for x in (name, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    counted = (
        rows.filter(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    ranked: dict[str, list[tuple[int, str]]] = {}
    for r in counted.collect():
        ranked.setdefault(r.lang, []).append((-r.n, r.gram))
    return {name: [gram for _, gram in sorted(grams)[:length]] for name, grams in sorted(ranked.items())}


class ProfileMatcher:
    """Ranks a text's n-grams and measures its distance to every profile."""

    def __init__(self, profiles: dict[str, list[str]]):
        self.names = sorted(profiles)
        self.length = max((len(p) for p in profiles.values()), default=0)
        grams = sorted({g for p in profiles.values() for g in p})
        chars = sorted({c for g in grams for c in g if c != "_"})
        # Symbols: 0 a word's edge, 1.. the profiles' letters, the last any other letter.
        self.base = len(chars) + 2
        self.symbol = np.where(_is_letter(), self.base - 1, 0).astype(np.int64)
        of = {"_": 0} | {c: i for i, c in enumerate(chars, 1)}
        for c in chars:
            self.symbol[ord(c)] = of[c]
        self.lookup = [np.zeros(self.base**size, np.int32) for size in (1, 2, 3)]
        for i, gram in enumerate(grams, 1):
            at = 0
            for c in gram:
                at = at * self.base + of[c]
            self.lookup[len(gram) - 1][at] = i
        self.n_grams = len(grams)
        place = {g: i for i, g in enumerate(grams)}
        self.ranks = np.full((len(self.names), len(grams)), -1, np.int64)
        for row, name in enumerate(self.names):
            for rank, gram in enumerate(profiles[name]):
                self.ranks[row, place[gram]] = rank

    def match(self, text: str | None) -> tuple[str, float]:
        """(language, score): the score is 1 for a text ranked exactly as the profile and 0 for
        one that shares nothing with it. Equal distances go to the first language by name."""
        if not text or not self.names:
            return UNDETERMINED, 0.0
        s = self.symbol[_codepoints(text)]
        if not s.any():
            return UNDETERMINED, 0.0
        s = np.concatenate(([0], s, [0]))
        two = s[:-1] * self.base + s[1:]
        three = two[:-1] * self.base + s[2:]
        counts = sum(np.bincount(look[x], minlength=self.n_grams + 1) for look, x in zip(self.lookup, (s, two, three)))[1:]
        order = np.argsort(-counts, kind="stable")[: self.length]
        order = order[counts[order] > 0]
        if not len(order):
            return self.names[0], 0.0
        theirs = self.ranks[:, order]
        apart = np.where(theirs < 0, self.length, np.abs(theirs - np.arange(len(order)))).sum(axis=1)
        best = int(apart.argmin())
        return self.names[best], float(1 - apart[best] / (self.length * len(order)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[str]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score. A text that is NULL, empty or without a
    letter is ``und`` with score 0; other columns of the input play no part."""

    def match_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ProfileMatcher(profiles)
        for batch in batches:
            found = [matcher.match(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(match_all, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents is held out of the
    profiles, so that accuracy can be measured on it."""
    docs = table(spark, base_dir, "documents")
    profiles = learn_profiles(docs.filter(~in_fold("doc_id", 4, 2)))
    return identify_languages(docs, profiles).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def drop_unidentified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are in some language, with their own columns; those identified as
    ``und`` go. The column ``lang``, where there is one, then holds the language identified. Where no document has a language label there is nothing to learn profiles from, and
    only texts that are NULL or have no letter go. The decision is made as the rows stream by, so no
    text is shuffled."""
    profiles = learn_profiles(docs.filter(~in_fold("doc_id", 4, 2)))
    at = docs.columns.index("text")
    lang = docs.columns.index("lang") if profiles else None

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ProfileMatcher(profiles)
        for batch in batches:
            texts = (x.as_py() for x in batch.column(at))
            if lang is None:
                yield batch.filter(pa.array([any(map(str.isalpha, text or "")) for text in texts], pa.bool_()))
                continue
            found = pa.array([matcher.match(text)[0] for text in texts], pa.string())
            yield batch.set_column(lang, batch.schema.names[lang], found).filter(pc.not_equal(found, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)
