"""SentencePiece encoding and decoding over a relational lattice.

A text, with one blank put in front, is cut into words that keep the blanks before them. The
encoding of a word is its best path through a lattice: each substring that is in the piece table is
an edge with the piece's score, and a character without a piece becomes its UTF-8 bytes. Of paths
with the same score the one whose last piece starts later wins.

The words that make up most of the corpus are encoded as a relation: their substrings are
exploded, joined to the piece table and grouped by word, and Spark's ``aggregate`` folds the edges
into the best path. The result is a lexicon of bounded size, which every task gets. Words outside
it are rare, and each task finds their paths as it meets them, by the same rule. So no text is
shuffled, and the lexicon decides only how fast a word is encoded, never how.

The scores of a vocabulary that was built by merging pairs are only ranks of merges. There the
path with the fewest pieces is best, and ranks decide between equals. That is close to what merging
in order gives, but not always the same; for scores that are log-probabilities the path is the model's own.
Merging joins the blanks of a run last, when the word behind them has its pieces. So there a run
scores as its single blanks do, and a little better the fewer pieces it has.

Decoding joins the pieces' bytes and drops the first blank; it gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from folio.llm.tables import table

MODEL = "piece_bpe_32k.model"
# Words of the lexicon, and the longest that it takes in.
LEXICON_SIZE, LONGEST = 200_000, 24
# A word must occur this often in one batch of documents to be counted for the lexicon.
LEAST = 3
# More than the ranks of any word's pieces add up to.
RANK_WEIGHT = 1e7
# What joining two blanks of a run adds: less than any difference of ranks, and exact in sums.
JOINED = 1 / 32
# Paths of rare words that a worker remembers, from task to task, before it starts afresh.
REMEMBERED = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a blank in the place of the model's blank sign, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[float, int]]
    byte_ids: list[int]
    content: list[bytes]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds the pieces in a word; each comes with its length, score and id."""
        finder = ahocorasick.Automaton()
        for piece, (score, i) in self.pieces.items():
            finder.add_word(piece, (len(piece), score, i))
        finder.make_automaton()
        return finder

    @cached_property
    def letters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.pieces if len(piece) == 1)

    @cached_property
    def byte_score(self) -> float:
        return min(score for score, _ in self.pieces.values()) - 10


def read_vocabulary(model_file: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, content = {}, [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte = int(piece[3:5], 16)
            byte_ids[byte] = i
            content.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i):
            content.append(b"")
        else:
            content.append(piece.encode())
            # Texts are cut between a word and the blank behind it, so no piece can reach across.
            if " " not in piece.lstrip(" "):
                pieces[piece] = (model.get_score(i), i)
    if all(score.is_integer() for score, _ in pieces.values()):
        pieces = {piece: (score - RANK_WEIGHT, i) for piece, (score, i) in pieces.items()}
        for piece in [p for p in pieces if len(p) > 1 and p.isspace() and " " in pieces]:
            pieces[piece] = (len(piece) * pieces[" "][0] + (len(piece) - 1) * JOINED, pieces[piece][1])
    return Vocabulary(pieces, byte_ids, content)


def cut(text: str) -> list[str]:
    """The words of a text, each with all blanks before it; line breaks stand alone, and so do
    blanks at the end of a line. Empty words may stand between them."""
    if "\0" in text:
        return re.findall(r" +[^ \n]*|\n|[^ \n]+", text)
    marked = text.replace(" ", "\0 ")
    if "  " in text:
        marked = marked.replace(" \0", " ")
    return marked.replace("\n", "\0\n\0").split("\0")


def best_path(word: str, vocabulary: Vocabulary) -> list[int]:
    """The ids of the best path through a word's lattice."""
    # By their ends, and of those with the same end the longest first.
    edges = vocabulary.finder.iter(word)
    if not vocabulary.letters.issuperset(word):
        spelled = [(at, (1, vocabulary.byte_score, -1)) for at, c in enumerate(word) if c not in vocabulary.letters]
        edges = sorted([*edges, *spelled], key=lambda edge: (edge[0], -edge[1][0]))
    scores, last = [0.0] + [-np.inf] * len(word), [(0, 0.0, 0)] * len(word)
    for end, edge in edges:
        score = scores[end + 1 - edge[0]] + edge[1]
        if score >= scores[end + 1]:
            scores[end + 1], last[end] = score, edge
    ids: list[int] = []
    n = len(word)
    while n:
        length, _, i = last[n - 1]
        ids += [i] if i >= 0 else [vocabulary.byte_ids[b] for b in reversed(word[n - 1].encode("utf-8", "surrogatepass"))]
        n -= length
    return ids[::-1]


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0):
            counts.update(cut(" " + (text.as_py() or "")))
        often = [(w, n) for w, n in counts.items() if n >= LEAST and 0 < len(w) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], names=["word", "n"])


def encode_words(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """(word, ids) for each distinct word whose characters are all pieces, by the relational lattice.

    ``pieces`` has piece, id and score; its size is that of the vocabulary, so it is broadcast."""
    spans = F.expr(f"flatten(transform(sequence(1, length(word)), b -> transform(sequence(greatest(1, b - {longest} + 1), b), a -> struct(a - 1 as start, b as stop))))")
    edges = (
        words.select("word", F.explode(spans).alias("span"))
        .select("word", "span.*", F.expr("substring(word, span.start + 1, span.stop - span.start)").alias("piece"))
        .join(F.broadcast(pieces), "piece")
    )
    lattice = edges.groupBy("word").agg(F.collect_list(F.struct("start", "stop", "id", "score")).alias("edges"))
    spelled = lattice.filter("size(filter(edges, e -> e.stop - e.start = 1)) = length(word)")
    # best[k] is the best path to the k-th character: its score, where its last piece starts, its ids.
    best = F.expr("""
        aggregate(
            sequence(1, length(word)),
            array(struct(0D as score, 0 as start, cast(array() as array<int>) as ids)),
            (best, stop) -> concat(best, array(array_max(transform(
                filter(edges, e -> e.stop = stop),
                e -> struct(best[e.start].score + e.score as score, e.start as start, concat(best[e.start].ids, array(e.id)) as ids))))),
            best -> best[length(word)].ids)
    """)
    return spelled.select("word", best.alias("ids"))


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", size: int = LEXICON_SIZE) -> dict[str, list[int]]:
    """The encodings of the ``size`` most frequent words."""
    spark = docs.sparkSession
    pieces = spark.createDataFrame([(p, i, s) for p, (s, i) in vocabulary.pieces.items()], "piece string, id int, score double")
    frequent = (
        docs.select(text).mapInArrow(_frequent_words, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).select("word")
    )
    return {r.word: r.ids for r in encode_words(frequent.repartition("word"), pieces, vocabulary.longest).toLocalIterator()}


class Paths(dict):
    """The ids of each word's best path, as 32-bit numbers. Words that the lexicon lacks are looked
    into when they are asked for, and remembered for a while."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict[str, list[int]]):
        super().__init__((word, array("i", ids).tobytes()) for word, ids in lexicon.items())
        self[""] = b""
        self.vocabulary, self.rare = vocabulary, []

    def __missing__(self, word: str) -> bytes:
        path = array("i", best_path(word, self.vocabulary)).tobytes()
        if len(word) <= LONGEST:
            if len(self.rare) >= REMEMBERED:
                for old in self.rare:
                    del self[old]
                self.rare.clear()
            self.rare.append(word)
            self[word] = path
        return path


class Encoder:
    """Encodes and decodes texts."""

    def __init__(self, vocabulary: Vocabulary, lexicon: dict[str, list[int]]):
        self.vocabulary, self.paths = vocabulary, Paths(vocabulary, lexicon)

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.paths.__getitem__, cut(" " + text))) if text else b"", np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.content.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


def _mapped(docs: DataFrame, vocabulary: Vocabulary, text: str, add: Callable[[Encoder, str | None], tuple], names: list[str], kinds: list[pa.DataType]) -> Callable:
    """Adds columns computed from each text; gives out rows in small batches, as encodings are long."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary, build_lexicon(docs, vocabulary, text)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = [add(encoder, t.as_py()) for t in batch.column(text)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=[*batch.schema.names, *names])

    return run


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Every row with its own columns and ``token_ids``. A NULL or empty text has no tokens."""
    run = _mapped(docs, read_vocabulary(model_file), text, lambda e, t: (e.encode(t),), ["token_ids"], [pa.list_(pa.int32())])
    return docs.mapInArrow(run, docs.withColumn("token_ids", F.array(F.lit(0))).schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Every row with ``decoded``, the text of its ``token_ids``; NULL stays NULL."""
    encoder = Encoder(read_vocabulary(model_file), {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else encoder.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def _digest(encoder: Encoder, text: str | None) -> tuple[int, str, bool]:
    ids = encoder.encode(text)
    return len(ids), hashlib.sha256(ids.astype("<i4").tobytes()).hexdigest(), encoder.decode(ids.tolist()) == (text or "")


def document_tokens(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """For every document, the number of its tokens, a digest of their ids (32-bit, little-endian)
    and whether they decode to the text exactly. The model is read from TOKENIZER_DIR by default."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    run = _mapped(docs, read_vocabulary(model_file or default_model()), "text", _digest, ["n_tokens", "ids_sha256", "decodes"], [pa.int64(), pa.string(), pa.bool_()])
    return docs.mapInArrow(run, "doc_id long, text string, n_tokens long, ids_sha256 string, decodes boolean").drop("text")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def tokenise_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, default_model())
