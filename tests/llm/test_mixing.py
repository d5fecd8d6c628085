"""Mixing of sources: targets against repeated sharing, and copies that fill them."""

import random
from collections import Counter

import pytest

pytest.importorskip("folio.llm")
from folio.llm.mixing import mix_documents, plan_mixture, source_targets, weights_in_turn


def shared_out(sizes: dict, weights: dict) -> dict:
    """Targets by sharing the rest again until no source is above three times its size."""
    targets, free, left = {}, set(sizes), sum(sizes.values())
    while over := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]]:
        for s in over:
            targets[s] = 3 * sizes[s]
            free.discard(s)
            left -= targets[s]
    return targets | {s: left * weights[s] / sum(weights[f] for f in free) for s in free}


def test_targets_are_shared_by_weight(spark):
    draw = random.Random(4)
    for _ in range(5):
        sizes = {f"s{i}": int(10 ** draw.uniform(0, 5)) for i in range(12)}
        weights = {s: draw.randint(1, 9) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight long")
        assert {r.source: r.target for r in source_targets(rows).collect()} == pytest.approx(shared_out(sizes, weights))


def test_copies_fill_the_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join("word" for _ in range(draw.randint(1, 60))), draw.choice("aaaaaabc"), 7) for i in range(3000)]
    rows += [(9000, None, "a", 7), (9001, " \n", None, 7), (9002, "one two", None, 7), (None, "no id", "b", 7), (None, "no id", "b", 7)]
    # "target" is a column of the documents' own.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    weights = weights_in_turn(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, None: 1}
    plan = plan_mixture(docs, weights).collect()
    assert len(plan) == len(rows) and {r.copies for r in plan if r.source_size == 2} == {3}
    assert all(r.copies <= 3 for r in plan)
    for target in {r.target for r in plan if r.source_size > 2}:
        assert sum(r.size * r.copies for r in plan if r.target == target) == pytest.approx(target, rel=0.01)
    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({k: sum(r.copies for r in plan if r.doc_id == k) for k in {r.doc_id for r in plan}})
    assert sorted(map(str, plan_mixture(docs.repartition(7), weights).collect())) == sorted(map(str, plan))


def test_sources_without_weight_or_words(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d", "y"), (3, "", "z")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0), ("z", 5.0)], "source string, weight double")
    plan = {r.doc_id: r for r in plan_mixture(docs, weights).collect()}
    assert {i: r.target for i, r in plan.items()} == {1: 4.0, 2: 0.0, 3: 0.0}
    assert plan[1].copies in (1, 2) and plan[2].copies == plan[3].copies == 0
    assert plan_mixture(docs.limit(0), weights).count() == 0
