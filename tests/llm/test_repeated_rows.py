"""One row of each near-duplicate group, also where ids repeat or are missing."""

import pytest

pytest.importorskip("folio.llm")
from folio.llm.simhash import keep_one_of_each_group


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a row delivered twice, copies without an id, and one id for two texts.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(50)) for name in ("red", "green", "blue", "grey"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (5, three), (5, four), (6, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (None, two), (5, three), (5, four)], key=str)
