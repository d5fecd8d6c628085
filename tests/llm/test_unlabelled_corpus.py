"""Language filtering of a corpus whose documents have no language labels."""

import pytest

pytest.importorskip("folio.llm")
from folio.llm.language import drop_unidentified


def test_documents_without_labels_stay(spark):
    rows = [(i, f"the house and the garden {i}", None) for i in range(20)] + [(20, None, None), (21, "", None), (22, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_unidentified(spark, docs, "").collect()) == list(range(20))
