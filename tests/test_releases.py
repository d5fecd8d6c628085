"""Releases: readers see all tables of a run or none, and keep the last good ones when a run fails."""

import tempfile

import pytest
from pyspark.sql import functions as F

from folio.plans import jobs
from folio.sources import tables as T
from folio.sources.releases import current_release, publish, read_release


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def seen(spark, root):
    return {name: sorted(r[0] for r in t.collect()) for name, t in read_release(spark, root).items()}


def test_readers_switch_to_all_tables_at_once(spark, root):
    assert seen(spark, root) == {}
    publish(spark, root, {"a": spark.range(2), "b": lambda written: written["a"].select(F.col("id") + 10)})
    old = read_release(spark, root)
    assert seen(spark, root) == {"a": [0, 1], "b": [10, 11]}
    publish(spark, root, {"a": spark.range(3)})
    assert seen(spark, root) == {"a": [0, 1, 2]} and current_release(spark, root)[0] == 2
    # A reader that began before the switch still has its tables.
    assert old["b"].count() == 2


def test_failed_runs_change_nothing(spark, root):
    publish(spark, root, {"a": spark.range(2), "b": spark.range(2)})
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped while writing"))).otherwise(F.col("id")).cast("long").alias("id"))

    def refuse(written):
        raise jobs.RowCountMismatch("checked")

    for tables, check in (({"a": spark.range(9), "b": broken}, None), ({"a": spark.range(9), "b": spark.range(9)}, refuse)):
        with pytest.raises(Exception, match="stopped while writing|checked"):
            publish(spark, root, tables, check)
        assert seen(spark, root) == {"a": [0, 1], "b": [0, 1]}


def test_release_of_the_booking_tables(spark, data_root, root):
    base = f"{data_root}/odd"
    raw, hotels, payments = T.bookings_raw(spark, base), T.hotels(spark, base), T.transactions_raw(spark, base)
    rows = {r.Table_Name: r for r in jobs.publish_release_job(spark, raw, hotels, payments, root).collect()}
    assert list(rows) == ["bookings_clean", "hotel_master", "transactions_raw", "analytics_view"]
    assert (rows["bookings_clean"].Rows, rows["transactions_raw"].Rows) == (raw.count(), payments.count())
    assert rows["bookings_clean"].IDs == rows["analytics_view"].IDs == raw.select("Booking_ID").dropna().distinct().count()
    assert rows["hotel_master"].Revenue is None and rows["analytics_view"].Revenue > rows["bookings_clean"].Revenue > 0
    assert read_release(spark, root)["transactions_raw"].exceptAll(payments).isEmpty()
    # Clean bookings that lost rows stay back.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs.cleaning, "clean_bookings", lambda bookings: bookings.limit(5))
        with pytest.raises(jobs.RowCountMismatch):
            jobs.clean_bookings_job(spark, raw, root)
    assert read_release(spark, root)["bookings_clean"].count() == raw.count()
