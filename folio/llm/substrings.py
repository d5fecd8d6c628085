"""Removal of repeated passages with suffix automata of reference shards.

A window is a run of 20 words of one document. Every window whose words also start earlier (in
a document with a smaller id, or further up in the same one) is a repeat, and every word that
lies in a repeat is removed; so the first copy of each passage stays.

One automaton of all earlier text would grow with the corpus and could not be sent to every
task. The reference is therefore cut into shards, and each shard meets only the text that can
match it:

1. Anchors. Of the six-word grams in a window, the one with the smallest hash is the window's
   anchor. Equal windows have equal anchors, so a window whose anchor occurs once in the corpus
   is no repeat and needs no further look. Anchors change only every few words.
2. Contexts. Around each anchor that occurs again, the run of all windows that share it is
   cut out: about 26 words. The contexts of an anchor are that anchor's shard.
3. Matching statistics. The contexts of a shard stream by in order of document and place. Each
   is run through the suffix automaton of the earlier ones, which gives for every word the length
   of the longest match that ends there; 20 or more is a repeat. Then the automaton takes it in.
4. The repeats of a document are merged to spans, and the words in them are removed.

A window that repeats within its own document is seen there by its hash and is not matched
against others; the first one stands for it.

An anchor that occurs very often, as in a passage that a large share of all documents hold, would
give an automaton as large as the number of different texts around it. Such an anchor's windows
are instead dealt out one by one, each under its own hash: then all contexts of a shard
are equal, whatever their number, and its automaton holds 20 words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import encoded, table

WINDOW = 20
ANCHOR = 6
# Occurrences beyond which the windows of an anchor are matched one by one.
COMMON_ANCHOR = 4000
# Texts are hashed together up to so many bytes: short ones cost little each, and the arrays fit the processor's cache.
CHUNK = 1 << 18

# Odd multipliers of the polynomial hashes over bytes and over words, modulo 2^64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)), dtype=np.uint64) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(BYTE_BASE), _Powers(WORD_BASE)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """The polynomial hash of each range of values, wherever it stands."""
    up, down = powers.to(len(values) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)))
    return _mixed((total[ends] - total[starts]) * down[starts])


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; words are split at ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    turns = np.diff(inside)
    return np.nonzero(turns == 1)[0], np.nonzero(turns == -1)[0]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _ranges(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), starts, ends, _BYTES)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    starts = np.arange(len(words) - size + 1)
    return _ranges(words, starts, starts + size, _WORDS)


def in_chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, as many together as make up ``CHUNK`` bytes; a NULL text is an empty one."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1])
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and where the words of each text begin, with their number at the end."""
    joined = b"\n".join(texts)
    starts, ends = word_places(joined)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return word_hashes(joined, starts, ends), np.searchsorted(starts, begins)


def windows(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of as many words as a window has, whether it lies within one text, and whether its words then
    already started further up in that text."""
    if len(words) < WINDOW:
        return np.zeros(0, bool), np.zeros(0, bool)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    inside = text[: 1 - WINDOW] == text[WINDOW - 1 :]
    hashes = gram_hashes(words, WINDOW)
    again = np.zeros(len(inside), bool)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        at = np.nonzero(inside & np.isin(hashes, twice))[0]
        at = at[np.argsort(hashes[at], kind="stable")]
        again[at[1:][(hashes[at[1:]] == hashes[at[:-1]]) & (text[at[1:]] == text[at[:-1]])]] = True
    return inside, again


def _first_least(values: np.ndarray, size: int) -> np.ndarray:
    """Where the least value of each run of ``size`` values stands, the first one of equals."""
    at, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        later = values[step:] < values[:-step]
        at, values = np.where(later, at[step:], at[:-step]), np.where(later, values[step:], values[:-step])
        reach += step
    return at


def anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, number of windows) of each run of windows with the same anchor. Of
    equal grams in a window the first counts. Windows that repeat within their text are left out."""
    inside, again = windows(words, bounds)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(words, ANCHOR)
    at = np.where(inside & ~again, _first_least(grams, WINDOW - ANCHOR + 1), -1)
    first = np.nonzero(np.diff(at, prepend=-2))[0]
    size = np.diff(first, append=len(at))
    new = at[first] >= 0
    return grams[at[first[new]]], first[new], size[new]


class SuffixAutomaton:
    """A suffix automaton over words that takes in one text after another."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list) -> None:
        follow, link, length, last = self.next, self.link, self.length, 0
        for w in words:
            known = follow[last].get(w)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is None:
                new = len(follow)
                follow.append({})
                length.append(length[last] + 1)
                link.append(0)
                p = last
                while p >= 0 and w not in follow[p]:
                    follow[p][w] = new
                    p = link[p]
                if p >= 0:
                    link[new] = self._split(p, w)
                last = new
            else:
                last = self._split(last, w)

    def _split(self, p: int, w) -> int:
        """The state for the longest text of ``p`` followed by ``w``, apart from longer ones."""
        follow, link, length = self.next, self.link, self.length
        q = follow[p][w]
        if length[q] == length[p] + 1:
            return q
        twin = len(follow)
        follow.append(dict(follow[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = twin
        while p >= 0 and follow[p].get(w) == q:
            follow[p][w] = twin
            p = link[p]
        return twin

    def matching_statistics(self, words: list) -> list[int]:
        """For each word, the length of the longest run ending there that the automaton holds."""
        follow, link, length = self.next, self.link, self.length
        state = matched = 0
        out = []
        for w in words:
            while state and w not in follow[state]:
                state = link[state]
                matched = length[state]
            after = follow[state].get(w)
            if after is None:
                matched = 0
            else:
                state = after
                matched += 1
            out.append(matched)
        return out


# A context's place is its first window, and in the low bits the number of windows less one,
# which is under WINDOW - ANCHOR + 1.
SIZE_BITS = 4


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, versions = (batch.column(i).to_numpy() for i in (0, 1))
        done = 0
        for texts in in_chunks(encoded(batch.column(2))):
            words, bounds = hashed_words(texts)
            gram, first, size = anchors(words, bounds)
            text = np.searchsorted(bounds, first, side="right") - 1
            columns = (gram.view(np.int64), docs[done + text], versions[done + text], first - bounds[text] << SIZE_BITS | size - 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "__doc", "__version", "place"])
            done += len(texts)


def _listed(column: pa.ListArray, *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """For a column of lists of structs, the row that each struct belongs to, and its fields."""
    structs = pc.list_flatten(column)
    return pc.list_parent_indices(column).to_numpy(), [structs.field(f).to_numpy(zero_copy_only=False) for f in fields]


def _cut_contexts(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text around each recurring anchor; windows of a common one each go under their own hash."""

    def rows_of(doc: int, version: int, words: bytes, places: set[tuple]) -> Iterator[tuple]:
        starts, ends = word_places(words)
        begins, stops = starts.tolist(), ends.tolist()
        for gram, place, common in sorted(places):
            first, size = place >> SIZE_BITS, (place & (1 << SIZE_BITS) - 1) + 1
            after = first + size + WINDOW - 1
            if common:
                hashes = gram_hashes(word_hashes(words, starts[first:after], ends[first:after]), WINDOW)
                for i, own in enumerate(hashes.view(np.int64).tolist(), first):
                    yield own, doc, version, i, words[begins[i] : stops[i + WINDOW - 1]]
            else:
                yield gram, doc, version, first, words[begins[first] : stops[after - 1]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            row, fields = _listed(batch.column("__places"), "gram", "place", "common")
            places = list(zip(*(f.tolist() for f in fields)))
            reach = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
            docs, versions = (batch.column(name).to_pylist() for name in ("__doc", "__version"))
            for i, words in enumerate(encoded(batch.column(text))):
                rows += rows_of(docs[i], versions[i], words, set(places[reach[i] : reach[i + 1]]))
                if len(rows) > 20_000:
                    yield _context_batch(rows)
                    rows = []
            yield _context_batch(rows)

    return cut


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "doc", "version", "first", "context"])


def _match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts come in order of shard, document and place. Gives the runs of words in repeats."""
    shard = seen = automaton = last = None
    for batch in batches:
        found = []
        for key, *place, context in zip(*(c.to_pylist() for c in batch.columns)):
            if key != shard:
                shard, automaton, seen, last = key, None, {context}, place
                first_context = context
                continue
            if place == last:
                continue  # the same row again, not another place
            last = place
            if context in seen:
                n = len(context.split())
                found.append((place[0], place[1], place[2], place[2] + n))
                continue
            seen.add(context)
            words = context.split()
            if automaton is None:
                automaton = SuffixAutomaton()
                automaton.add(first_context.split())
            matched = automaton.matching_statistics(words)
            automaton.add(words)
            start = None
            for i, n in enumerate(matched):
                if n >= WINDOW:
                    start = i - WINDOW + 1 if start is None else start
                elif start is not None:
                    found.append((place[0], place[1], place[2] + start, place[2] + i))
                    start = None
            if start is not None:
                found.append((place[0], place[1], place[2] + start, place[2] + len(words)))
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                         names=["__doc", "__version", "start", "end"])


def _numbered(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Adds what places a row: its id, NULL after all others, and where ids are not
    unique, a hash of the text, so that rows that share an id are still apart."""
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    unique = docs.groupBy(doc.alias("doc")).count().filter("count > 1").isEmpty()
    # The zero is computed: were it a literal, Spark would drop it from the joins' keys, and what
    # is grouped by both columns would be shuffled once more.
    return docs.withColumns({"__doc": doc, "__version": doc - doc if unique else F.xxhash64(text)})


def repeated_spans(numbered: DataFrame, text: str, common: int = COMMON_ANCHOR) -> DataFrame:
    """(__doc, __version, __spans): for each document with text that stands in an earlier document,
    the runs of words (first, and after the last) that lie in a window which starts there."""
    placed = numbered.select("__doc", "__version", text).mapInArrow(_anchor_rows, "gram long, __doc long, __version long, place long")
    again = placed.groupBy("gram").count().filter("count > 1").select("gram", (F.col("count") > common).alias("common"))
    by_document = (
        placed.join(again, "gram")
        .groupBy("__doc", "__version").agg(F.collect_list(F.struct("gram", "place", "common")).alias("__places"))
    )
    # All columns stay, though only the text is needed: so this shuffle of the documents is the
    # same as the one that later meets the spans, and Spark runs it once.
    contexts = numbered.join(by_document, ["__doc", "__version"]).mapInArrow(_cut_contexts(text), "shard long, doc long, version long, first int, context binary")
    repeats = contexts.repartition("shard").sortWithinPartitions("shard", "doc", "version", "first").mapInArrow(_match_shards, "__doc long, __version long, start int, end int")
    return repeats.groupBy("__doc", "__version").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))


def _without_repeats(texts: list[bytes], row: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """For each text, (number of words, number removed, the others joined by blanks): those in its spans and in repeats
    within the text are removed. A span is the number of its text, its first word and the one after its last."""
    words, bounds = hashed_words(texts)
    again = np.nonzero(np.diff(windows(words, bounds)[1], prepend=False, append=False))[0]
    # How many runs begin at each word, less those that ended before it.
    opened = np.bincount(np.append(bounds[row] + start, again[::2]), minlength=len(words) + 1)
    closed = np.bincount(np.append(bounds[row] + end, again[1::2] + WINDOW - 1), minlength=len(words) + 1)
    keep = np.cumsum(opened - closed)[:-1] == 0
    kept = np.diff(np.append(0, np.cumsum(keep))[bounds]).tolist()
    for text, first, after, n in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), kept):
        stay = text.split()
        yield after - first, after - first - n, b" ".join(stay if n == len(stay) else compress(stay, keep[first:after].tolist()))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its own columns, plus n_words, n_removed and kept, the words that stay
    joined by single blanks. A NULL text has no words. Rows that repeat both id and text count as
    one document; with a NULL id, a document comes after all others. Columns of the input
    that are named like one of these results give way to it."""
    docs = docs.drop("n_words", "n_removed", "kept")
    numbered = _numbered(docs, doc_id, text)
    names = docs.columns
    joined = numbered.join(repeated_spans(numbered, text), ["__doc", "__version"], "left")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, spans = _listed(batch.column("__spans"), "start", "end")
            found, done = [], 0
            for texts in in_chunks(encoded(batch.column(text))):
                own = slice(*np.searchsorted(row, (done, done + len(texts))))
                found += _without_repeats(texts, row[own] - done, *(s[own] for s in spans))
                done += len(texts)
            totals, removed, kept = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(2 + i) for i in range(len(names))), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=[*names, "n_words", "n_removed", "kept"],
            )

    schema = docs.select(*docs.columns, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema
    return joined.mapInArrow(rewrite, schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words were removed as repeats, and a digest of what stays."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without passages of 20 or more words that stand earlier in the corpus.
    A text without repeats stays as it is, white space included. ``n_chars``, where there is one, follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = remove_repeats(docs.select("doc_id", "text", *([F.struct(*others).alias("__others")] if others else [])))
    changed = F.col("n_removed") > 0
    new = {"doc_id": F.col("doc_id"), "text": F.when(changed, F.col("kept")).otherwise(F.col("text"))} | {c: F.col("__others")[c] for c in others}
    if "n_chars" in new:
        new["n_chars"] = F.when(changed, F.length("kept")).otherwise(new["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*[new[c].alias(c) for c in docs.columns])
