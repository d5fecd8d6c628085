"""Benchmark decontamination by Wu-Manber multi-pattern search.

The patterns are windows of ten consecutive words of the benchmark items. Texts and patterns are
reduced to lower-case words between single blanks, so a match can only begin and end at a word.
For each block of bytes a shift table says how far the search may jump without missing a
pattern; where the jump is zero, the block picks the few patterns that end there (looking only
at the length of the shortest pattern), and a direct comparison confirms each.

The patterns go to every task, so they are cut into shards of bounded size, whose tables are built one
after the other for each group of documents. Documents are read once for every 128 MB of benchmark
text; only a larger benchmark needs its results merged by document.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.tables import encoded, table

WINDOW = 10
# Bytes of benchmark text in one shard; its tables take a few dozen times as much in a task.
SHARD_BYTES = 1_000_000
# Bytes of benchmark text that go to every task for one reading of the documents.
PASS_BYTES = 128_000_000
# Bytes of documents that a task holds while it searches them for one shard after the other.
GROUP_BYTES = 64_000_000

T = TypeVar("T")

# Words are runs of a-z, 0-9 and bytes outside ASCII; A-Z turns to lower case, the rest to blanks.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normalised(text: bytes | None) -> bytes:
    """The words of a text, each between single blanks: `` w1 w2 w3 ``; without words, nothing."""
    words = text.translate(NORMAL).split() if text else []
    return b" %b " % b" ".join(words) if words else b""


def windows(text: bytes | None, size: int = WINDOW) -> list[bytes]:
    """Every run of ``size`` words of an item, or the whole of a shorter one."""
    words = normalised(text).split()
    return [b" %b " % b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


class WuManber:
    """Finds all occurrences of a set of byte patterns."""

    def __init__(self, patterns: list[bytes]):
        self.shortest = min(map(len, patterns))
        # Longer blocks are rarer in the text and allow longer jumps on average.
        self.block = min(8, max(1, self.shortest // 3))
        self.longest_jump = self.shortest - self.block + 1
        self.jump: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.shortest + 1):
                part = pattern[end - self.block : end]
                self.jump[part] = min(self.jump.get(part, self.longest_jump), self.shortest - end)
            self.ending[pattern[self.shortest - self.block : self.shortest]].append(pattern)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, pattern) of every occurrence, in order of start."""
        at, block, jump, longest = self.shortest, self.block, self.jump.get, self.longest_jump
        while at <= len(text):
            suffix = text[at - block : at]
            step = jump(suffix, longest)
            if not step:
                start = at - self.shortest
                for pattern in self.ending[suffix]:
                    if text.startswith(pattern, start):
                        yield start, pattern
                step = 1
            at += step


class PatternSet:
    """The windows of some items, in classes of similar length, since the shortest pattern of a
    search bounds its jumps."""

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for window in windows(text, size):
                self.items[window].add(item)
        classes: dict[int, list[bytes]] = defaultdict(list)
        for window in self.items:
            classes[min(len(window).bit_length(), 6)].append(window)
        self.searches = [WuManber(patterns) for patterns in classes.values()]

    def find(self, text: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged byte spans of all occurrences in a normalised text, and the items they are of."""
        found, items = [], set()
        for search in self.searches:
            for start, pattern in search.search(text):
                found.append((start, start + len(pattern)))
                items |= self.items[pattern]
        return merged(found), items

    def occurs(self, text: bytes) -> bool:
        """Whether a normalised text has any of the windows."""
        return any(True for search in self.searches for _ in search.search(text))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or share a blank become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def shards(items: list[tuple[str, bytes]], size: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of about ``size`` bytes of text; one empty list if there are none."""
    shard, held = [], 0
    for item in items:
        shard.append(item)
        held += len(item[1])
        if held >= size:
            yield shard
            shard, held = [], 0
    if shard or not items:
        yield shard


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The batches in lists of about ``size`` bytes."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.nbytes
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def searched(batches: Iterator[pa.RecordBatch], text: int, items: list[tuple[str, bytes]], size: int, shard_bytes: int,
             look: Callable[[PatternSet, bytes], T], both: Callable[[T, T], T]) -> Iterator[tuple[pa.RecordBatch, list[T]]]:
    """Each batch with what ``look`` finds in each of its texts. The tables of one shard are in memory at
    a time, for as many batches as are worth building them; ``both`` joins what two shards gave."""
    parts = list(shards(items, shard_bytes))
    patterns = PatternSet(parts[0], size)
    for group in _groups(batches, GROUP_BYTES if len(parts) > 1 else 0):
        found: list[list[T]] = []
        for number, part in enumerate(parts):
            if len(parts) > 1:
                patterns = PatternSet(part, size)
            for at, batch in enumerate(group):
                seen = [look(patterns, normalised(words)) for words in encoded(batch.column(text))]
                if number:
                    found[at] = [both(x, y) for x, y in zip(found[at], seen)]
                else:
                    found.append(seen)
        yield from zip(group, found)


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Broadcast]:
    """The items for one reading of the documents after the other, with one list on the driver at a time."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.encode(text, "UTF-8").alias("text")).dropna()
    context, held, size = benchmark.sparkSession.sparkContext, [], 0
    for r in rows.toLocalIterator():
        held.append((r.item_id, bytes(r.text)))
        size += len(r.text)
        if size >= PASS_BYTES:
            yield context.broadcast(held)
            held, size = [], 0
    if held:
        yield context.broadcast(held)


FOUND = "doc_id long, row long, text_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _words_hit(patterns: PatternSet, words: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(number of words, spans in words, items) of a normalised text."""
    found, items = patterns.find(words)
    # A span of n words holds n + 1 blanks.
    placed, at, before = [], 0, 0
    for start, end in found:
        before += words.count(b" ", at, start)
        placed.append((before, before + words.count(b" ", start, end) - 1))
        at = start
    return max(0, words.count(b" ") - 1), placed, items


def _search(items: Broadcast | None, size: int, shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def both(x: tuple, y: tuple) -> tuple:
        return x[0], x[1] + y[1], x[2] | y[2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in searched(batches, 2, items.value if items else [], size, shard_bytes, _words_hit, both):
            spans = [[{"start": start, "end": end} for start, end in sorted(placed)] for _, placed, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array([sorted(of) for _, _, of in found], pa.list_(pa.string()))],
                names=["doc_id", "row", "text_words", "spans", "items"],
            )

    return search


def covered_words(spans: str) -> Column:
    """How many words lie in at least one of the spans, which are in order of their start."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("total"), zero.alias("reach")),
        lambda seen, span: F.struct(
            (seen["total"] + F.greatest(zero, span["end"] - F.greatest(span["start"], seen["reach"]))).alias("total"),
            F.greatest(seen["reach"], span["end"]).alias("reach"),
        ),
        lambda seen: seen["total"],
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", size: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, spans (first word and the word after the last of
    each hit, in order) and items (ids of the benchmark items with a window in the document, as
    sorted strings). A NULL text has no words; an item without words, id or text has no windows."""
    # The row number only tells apart rows with the same id when several readings are merged.
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    parts = [rows.mapInArrow(_search(items, size, shard_bytes), FOUND) for items in [*_passes(benchmark, item_id, item_text)] or [None]]
    if len(parts) == 1:
        return parts[0].select("doc_id", F.col("text_words").alias("n_words"), "spans", "items")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("row", "doc_id").agg(
        F.max("text_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words lie in ten-word runs of a benchmark item, and in how many items."""
    found = find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without a ten-word run of a benchmark item. Each row is judged by its own text as it
    streams by, so ids don't matter and no text is shuffled."""
    at = docs.columns.index("text")

    def without(items: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, found in searched(batches, at, items.value, WINDOW, SHARD_BYTES, PatternSet.occurs, operator.or_):
                yield batch.filter(pa.array([not hit for hit in found], pa.bool_()))

        return keep

    for items in _passes(table(spark, base_dir, "benchmark"), "item_id", "text"):
        docs = docs.mapInArrow(without(items), docs.schema)
    return docs
