"""Best paths through a word's lattice against a search of every way to cut the word."""

import random

import numpy as np

from folio.llm.sentencepiece import Encoder, Vocabulary, best_path, cut, encode_words

# A made-up vocabulary with equal scores; "z" is no piece by itself.
SCORES = {" ": -4.0, "a": -3.0, "b": -3.0, "ab": -5.0, "ba": -6.0, "aba": -8.0, " a": -6.0, "bb": -7.0, "zz": -9.0}
VOCABULARY = Vocabulary({piece: (score, 1000 + i) for i, (piece, score) in enumerate(SCORES.items())}, list(range(256)), [])
WORDS = ["".join(random.Random(n).choices("aabb z", k=n % 9 + 1)) for n in range(200)]


def every_path(word):
    """(score, starts from last to first, ids) of every path."""
    if not word:
        yield 0.0, (), []
    for start in range(len(word)):
        piece = word[start:]
        if piece in SCORES:
            edge = SCORES[piece], [VOCABULARY.pieces[piece][1]]
        elif len(piece) == 1:
            edge = VOCABULARY.byte_score, list(piece.encode())
        else:
            continue
        for score, starts, ids in every_path(word[:start]):
            yield score + edge[0], (start, *starts), ids + edge[1]


def test_best_path():
    for word in WORDS:
        assert best_path(word, VOCABULARY) == max(every_path(word))[2], word


def test_relational_lattice_finds_the_same_paths(spark):
    pieces = spark.createDataFrame([(p, i, s) for p, (s, i) in VOCABULARY.pieces.items()], "piece string, id int, score double")
    words = spark.createDataFrame([(w,) for w in set(WORDS)], "word string")
    got = {r.word: r.ids for r in encode_words(words, pieces, VOCABULARY.longest).collect()}
    assert got == {w: best_path(w, VOCABULARY) for w in WORDS if "z" not in w}


def test_words_with_and_without_lexicon():
    text = "ab  ba\n\n a\0b zz"
    assert "".join(cut(text)) == text
    ids = Encoder(VOCABULARY, {}).encode(text)
    assert np.array_equal(ids, Encoder(VOCABULARY, {" ba": best_path(" ba", VOCABULARY)}).encode(text))
    assert ids.tolist() == [i for word in cut(" " + text) for i in best_path(word, VOCABULARY)]
