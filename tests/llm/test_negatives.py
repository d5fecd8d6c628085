"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("folio.llm")
from folio.llm import negatives
from folio.llm.negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, label int, embedding array<double>, part int"


def test_table_scores_are_inner_products():
    draw = np.random.default_rng(1)
    for dimensions, largest in ((8, 3), (24, 300), (64, 1 << 25)):
        some, many = (draw.integers(-largest, largest + 1, (n, dimensions)) for n in (5, 5000))
        assert (scores(subset_sums(some), bit_planes(many)) == some @ many.T).all()


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAST_VECTORS", 50)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 11))
    vectors = [centres[i % 6] + 0.4 * draw.normal(size=11) for i in range(300)]
    # Copies give equal scores.
    vectors[20:40] = [vectors[20]] * 20
    rows = [(i, int(draw.integers(0, 3)), v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(400, None, [1.0] * 11, 1), (410, 1, None, 1), (420, 1, [float("nan")] * 11, 1), (430, 1, [None] * 11, 1), (440, 2, [1.0, 2.0], 1), (None, 1, [1.0] * 11, 1), (450, 1, [], 1), rows[7], rows[30]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}

    numbers, label, want = np.floor(256 * np.array(vectors)).astype(int), np.array([r[1] for r in rows]), set()
    for anchor in range(0, 300, 10):
        score = numbers @ numbers[anchor]
        order = sorted(range(300), key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[anchor] and i != anchor][:5]:
            below = [i for i in order if label[i] != label[anchor] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want |= {(anchor, p, rank, i, int(score[p]), int(score[i])) for rank, i in enumerate(below, 1)}
    assert got == want and want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
