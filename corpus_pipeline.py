"""A training corpus from raw documents: each stage reads what the one before it wrote.

Texts without any language go, one document of each near-duplicate group stays, repeated passages
are cut down to their first copy, documents with benchmark passages go, and the rest is tokenised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from folio.llm.decontaminate import drop_contaminated
from folio.llm.language import drop_unidentified
from folio.llm.sentencepiece import tokenise_documents
from folio.llm.simhash import keep_one_of_each_group
from folio.llm.substrings import drop_repeated_passages
from folio.llm.tables import table
from folio.session import work_dir

STAGES = [
    ("language identification", drop_unidentified),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenisation", tokenise_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus. Every stage's result is a Parquet table in the shared work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
