"""Month-end states, payment features, refusals, earned nights, patterns, outbreaks and forecasts against plain loops
over the same rows."""

import datetime as dt
import re
from math import log

import pytest
from pyspark.sql import functions as F
from folio.operators.asof import frequent_values, known_before
from folio.operators.history import month_end_revenue
from folio.sources import tables as T

DAY = dt.timedelta(days=1)
OUTCOMES = ["Chargeback", "Success", "Refunded", "Pending", "Failed"]


def status(text):
    return next((s for s in OUTCOMES if s.lower() == (text or "").strip(" ").lower()), text)


def test_month_ends_shuffle_payments_once_and_count_repeats_once(spark):
    # Made-up tables: payment T1 is charged back in February; T2 succeeds, for the same booking and another.
    at = dt.datetime
    events = spark.createDataFrame([
        (1, "T1", "Success", at(2025, 1, 5), at(2025, 1, 5)), (2, "T1", "chargeback ", at(2025, 2, 5), at(2025, 2, 6)), (3, "T2", "Success", at(2025, 2, 7), at(2025, 2, 7)),
        (4, None, "Success", at(2025, 1, 5), at(2025, 1, 5))], "Event_ID long, Transaction_ID string, Status string, Event_Time timestamp, Received_At timestamp")
    rows = [("T1", "BK_1"), ("T2", "BK_1"), ("T2", "BK_2"), (None, "BK_2"), ("T2", None), ("T2", "")]
    bookings = spark.createDataFrame([("BK_1", 10), ("BK_2", None)], "Booking_ID string, Total_Amount int").withColumn("Total_Amount", F.col("Total_Amount").cast("decimal(10,2)"))
    want = {(dt.date(2025, 1, 1), "Success", 1, 10), (dt.date(2025, 2, 1), "Chargeback", 1, 10), (dt.date(2025, 2, 1), "Success", 1, 0)}
    for payments in (rows, rows * 3 + rows[:1]):
        months = month_end_revenue(bookings, spark.createDataFrame(payments, "Transaction_ID string, Booking_ID string"), events)
        assert {tuple(r) for r in months.collect()} == want
    assert not re.search(r"hashpartitioning\(Transaction_ID#\d+, Booking_ID", months._jdf.queryExecution().executedPlan().toString())


def test_known_before_cuts_only_frequent_keys_into_days(spark):
    hour = 3_600_000_000
    marks = [("busy", i * 5 * hour, 1) for i in range(40)] + [("rare", 3 * hour, 1), ("rare", 90 * hour, 1), (None, 0, 1)]
    asks = [(n, key, at * hour) for n, (key, at) in enumerate([("busy", 0), ("busy", 77), ("busy", 300), ("rare", 3), ("rare", 91), ("rare", 400), ("new", 5), (None, 9)])]
    asked, marked = spark.createDataFrame(asks, "n int, key string, at long"), spark.createDataFrame(marks, "key string, at long, total long")
    frequent = frequent_values(marked.unionByName(spark.range(5000).selectExpr("concat('one', id) AS key", "id AS at", "1L AS total")), ["key"])["key"]
    assert frequent == ["busy"] and frequent_values(marked.limit(0), ["key"]) == {"key": []}
    want = {(n, key, at, sum(k == key and t < at for k, t, _ in marks) or None if key else None) for n, key, at in asks}
    for by_day in (None, F.col("key").isin(frequent), F.lit(False)):
        assert {tuple(r) for r in known_before(asked, marked, "key", ["total"], by_day=by_day).collect()} == want
