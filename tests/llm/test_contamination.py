"""Benchmark passages in documents, against a plain search through every run of words."""

import re

import pytest

from folio.llm import decontaminate
from folio.llm.decontaminate import covered_words, drop_contaminated, find_contamination

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        found, hit, of = words(text), set(), set()
        for i in range(len(found)):
            for n in sizes:
                run = tuple(found[i : i + n])
                if len(run) == n and run in windows:
                    hit.update(range(i, i + n))
                    of |= windows[run]
        out.append((doc, len(found), len(hit), sorted(of)))
    return sorted(out, key=repr)


# (bytes whose tables are in memory at once, bytes for one reading of the documents)
@pytest.mark.parametrize("shard,reading", [(1_000_000, 128_000_000), (3_000, 128_000_000), (3_000, 20_000)])
def test_every_hit_is_found(spark, data_root, monkeypatch, shard, reading):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", reading)
    docs, items = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_contamination(docs, items, shard_bytes=shard).select("doc_id", "n_words", covered_words("spans"), "items")
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    patterns = [tuple(r) for r in items.select("item_id", "text").dropna().collect()]
    want = plain_search(texts, patterns)
    assert any(hits for _, _, hits, _ in want)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == want

    clean = sorted((repr(r.doc_id) for r in drop_contaminated(spark, docs, f"{data_root}/odd").collect()))
    assert clean == sorted(repr(doc) for doc, _, hits, _ in want if not hits)
