"""Texts that are hashed together give what each of them gives alone."""

import numpy as np

from folio.llm import substrings


def _alone_and_together(texts):
    alone = [substrings.anchors(*substrings.hashed_words([text])) for text in texts]
    words, bounds = substrings.hashed_words(texts)
    gram, first, size = substrings.anchors(words, bounds)
    text = np.searchsorted(bounds, first, side="right") - 1
    together = list(zip(text.tolist(), gram.tolist(), (first - bounds[text]).tolist(), size.tolist()))
    return [(i, *(int(x) for x in run)) for i, runs in enumerate(alone) for run in zip(*runs)], together


def test_texts_hashed_together_stay_apart():
    draw = np.random.default_rng(5)
    passage = b" ".join(b"p%d" % i for i in range(30))
    # Made-up words; few different ones, so that grams and windows repeat within texts and between them.
    texts = [b"\t ".join(b"w%d" % w for w in draw.integers(0, most, n)) for most, n in ((2, 90), (900, 70), (3, 19), (3, 20), (1, 45), (50, 200))]
    texts = [b"", passage, *texts, passage + b" and " + passage, b" ", texts[1], passage]
    alone, together = _alone_and_together(texts)
    assert together == alone and {i for i, *_ in together} == {1, 2, 3, 5, 6, 7, 8, 10, 11}

    none = np.zeros(0, np.int64)
    kept = list(substrings._without_repeats(texts, none, none, none))
    assert kept == [row for text in texts for row in substrings._without_repeats([text], none, none, none)]
    # The second copy within one text goes; the copies in other texts are no repeats within a text.
    assert kept[8] == (61, 30, passage + b" and") and kept[1] == kept[11] == (30, 0, passage)


def test_every_text_is_in_one_chunk(monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 5)
    assert list(substrings.in_chunks([b"abc", None, b"de", b"longer than a chunk", b"f"])) == [[b"abc", b"", b"de"], [b"longer than a chunk"], [b"f"]]
