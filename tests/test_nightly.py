"""The nightly run exports compressed CSV files and keeps no shuffle files of finished reports."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from folio.plans import jobs


def test_exports_are_compressed_and_shuffles_cleaned(spark, data_root):
    out, before, during = tempfile.mkdtemp(prefix="run-", dir="/tmp"), spark.conf.get(jobs.SHUFFLE_CLEANUP), []

    def towns(s):
        during.append(spark.conf.get(jobs.SHUFFLE_CLEANUP))
        return s.view.groupBy("Municipality").agg(F.count(F.lit(1)).alias("n"))

    manifest = jobs.nightly_reports_run(spark, f"{data_root}/sf0.001", out, {"towns": towns, "view": lambda s: s.view}).collect()
    for name, rows in manifest:
        files = [f.name for f in Path(out, "reports", name).glob("part-*")]
        assert files and all(f.endswith(".csv.gz") for f in files)
        assert spark.read.csv(f"{out}/reports/{name}", header=True).count() == rows
    assert during == ["true"] and spark.conf.get(jobs.SHUFFLE_CLEANUP) == before
