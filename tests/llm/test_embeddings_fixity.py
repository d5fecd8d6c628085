"""Embedding groups against all pairs, and audits of a damaged archive copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("folio.llm")
from folio.llm.embeddings import near_duplicate_vectors
from folio.llm.fixity import audit_replica, record_hashes, warc_records


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    points = np.concatenate([centres[i % 12] + draw.normal(size=16) * 0.25 for i in range(120)]).reshape(-1, 16)
    points[5] = points[4]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] + [1.0] * 15), (203, []), (204, [None] + [1.0] * 15)]
    rows = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(rows).collect()}
    assert len(got) == 125
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    found = sum(got[i].n_links for i in range(120))
    assert 0.9 * (near.sum() - 120) <= found <= near.sum() - 120


def test_lone_pairs_near_the_threshold(spark):
    draw = np.random.default_rng(5)
    one, off = draw.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off -= (one * off).sum(axis=1, keepdims=True) * one
    cosine = draw.uniform(0.9001, 0.92, size=(1000, 1))
    other = cosine * one + np.sqrt(1 - cosine**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    rows = [(i, p.tolist()) for i, p in enumerate(np.concatenate([one, other]))]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (1, i % 1000) for i in range(2000)}


def test_ids_with_and_without_a_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (3, [0.0, 0.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in got) == [("1", 0, 1), ("1", 1, 1), ("2", 1, 1), ("3", 0, 3), ("None", 0, None)]


def test_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", "<p>text</p>" * i) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    ours = record_hashes(warc_records(pages, per_file=100))
    assert all(r.root == r.replica_root and not r.damaged for r in audit_replica(ours, ours).collect())
    hit, lost = (ours.filter(f"page_id = {i}").first() for i in (150, 299))
    theirs = ours.filter("page_id is null or page_id != 299").replace(hit.hash, "0" * 64, "hash")
    got = {r.file: [tuple(d) for d in r.damaged] for r in audit_replica(ours, theirs).collect() if r.damaged}
    assert got == {hit.file: [(hit.offset, "changed")], lost.file: [(lost.offset, "missing")]}


def test_damage_that_moves_later_records(spark):
    # Made-up pages; the copy loses one record, cuts one short and has one too many.
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", "<p>text</p>" * i) for i in range(300)] + [(None, None, None)] * 3, "page_id long, url string, html string")
    records = warc_records(pages, per_file=100)
    ours = record_hashes(records)
    at = {r.page_id: r.offset for r in ours.collect()}
    cut = F.when(F.col("page_id") == 150, F.expr("substring(record, 1, 90)")).otherwise(F.col("record"))
    theirs = record_hashes(records.filter("page_id is null or page_id not in (3, 110)").withColumn("record", cut))
    got = {r.file[-7:]: [tuple(d) for d in r.damaged] for r in audit_replica(ours, theirs).collect() if r.damaged}
    assert got == {"00.warc": [(at[3], "missing")], "01.warc": [(at[110], "missing"), (at[150], "changed")]}
    back = {r.file[-7:]: [d.fault for d in r.damaged] for r in audit_replica(theirs, ours).collect() if r.damaged}
    assert {file: sorted(faults) for file, faults in back.items()} == {"00.warc": ["extra"], "01.warc": ["changed", "extra"]}
