"""Hand-worked cases for the reviews of prices, payers, payment timing and fraud rules."""

from datetime import date, datetime, timezone
from decimal import Decimal

from folio.operators import review, view
from folio.sources.schemas import (
    BOOKINGS_CLEAN_SCHEMA, BOOKINGS_RAW_SCHEMA, HOTEL_SCHEMA, PAYMENT_EVENTS_SCHEMA, RESERVATIONS_SCHEMA, TRANSACTIONS_RAW_SCHEMA,
)

HOTELS = [("MED1", "Town", "City Hotel", "Medium"), ("BOR1", "Borgoluce", "Luxury Hotel", "High"),
          ("BOR1", "Borgoluce", "Luxury Hotel", "Medium-High"), ("NUL1", "Town", "City Hotel", None)]


def at(day, hour=0, minute=0, second=0):
    return datetime(2025, 6, day, hour, minute, second, tzinfo=timezone.utc)


def hotels(spark):
    return spark.createDataFrame(HOTELS, HOTEL_SCHEMA)


def test_price_bands(spark):
    rows = [("in", "MED1", 3, "552.00"), ("out", "MED1", 3, "552.01"), ("second", "BOR1", 1, "280.00"), ("low", "BOR1", 1, "100.00"),
            ("none", "NUL1", 1, "1.00"), ("unknown", "X", 1, "1.00"), ("no nights", "MED1", None, "9.00")]
    b = spark.createDataFrame([(i, h, None, None, n, Decimal(a)) for i, h, n, a in rows], BOOKINGS_CLEAN_SCHEMA)
    got = {r.Booking_ID: r for r in review.outside_price_band(b, hotels(spark)).collect()}
    assert set(got) == {"out", "low"}
    assert got["out"].Amount_Per_Night == Decimal("184.00") and got["low"].Price_Ranges == ["High", "Medium-High"]


def test_name_changes(spark):
    names = ["MR. BEN COLE", " Ben Cole", "Ben Cole", "Ben", None]
    got = review.name_changes(spark.createDataFrame([(n,) for n in names], "Customer_Name string")).collect()
    assert [tuple(r)[2:] for r in got] == [(4, 1, 0), (4, 2, 1), (3, 0, 0), (3, 0, 0)]
    assert [r.Names for r in review.name_changes(spark.createDataFrame([], "Customer_Name string")).collect()] == [0] * 4


def test_rule_backtest_and_payer_mix(spark):
    rows = [("a", "BOR1", 1, "2500"), ("b", "MED1", 9, "50"), ("c", "MED1", 1, None)]
    b = spark.createDataFrame([(i, h, None, None, n, a and Decimal(a)) for i, h, n, a in rows], BOOKINGS_CLEAN_SCHEMA)
    p = spark.createDataFrame([("1", "a", "PayPal", "US", "Chargeback", "x"), ("2", "b", "PayPal", "US", "Chargeback", "x"),
                               ("3", "c", "PayPal", "IT", "Success", "x")], TRANSACTIONS_RAW_SCHEMA)
    kinds = ("Transaction_Status", "Country", "Payment_Method")
    got = {r.Rule: r for r in review.rule_backtest(view.enrich_counted(b, hotels(spark), p, by=kinds)).collect()}
    # The luxury hotel is listed twice, so its booking counts twice.
    for rule in ("strong_auth", "high_value", "high_risk_origin", "any"):
        assert got[rule][1:5] == (2, 2, 1, 0) and got[rule].Precision_Pct == 100 and round(got[rule].Recall_Pct, 3) == 66.667
    mix = {(r.Municipality, r.Country): r for r in review.payer_mix(view.enrich_counted(b, hotels(spark), p, by=("Country",))).collect()}
    assert mix["Town", "US"].Booking_Share == 0.5 and mix["Town", "US"].Overall_Booking_Share == 0.75
    assert mix["Town", "IT"].Revenue == 0 and mix["Town", "IT"].Revenue_Shift is None


def test_blacklist_counts_from_the_day_after(spark):
    p = spark.createDataFrame([("T1", "a", None, None, None, " 1.1.1.1"), ("T2", "b", None, None, None, "1.1.1.1"), ("T3", "b", None, None, None, "2.2.2.2")], TRANSACTIONS_RAW_SCHEMA)
    e = spark.createDataFrame([(1, "T1", "chargeback", None, at(3)), (1, "T1", "Chargeback", at(1), at(9)), (2, "T3", "Success", at(1), at(1))], PAYMENT_EVENTS_SCHEMA)
    b = spark.createDataFrame([(i, None, None, date(2025, 6, d), None, None) for i, d in (("a", 3), ("b", 4), ("b", 4), ("b", 5))], BOOKINGS_CLEAN_SCHEMA)
    assert sorted(tuple(r) for r in review.blacklist_hits(e, p, b).collect()) == [(date(2025, 6, 4), 1, 1), (date(2025, 6, 5), 1, 1)]


def test_busiest_hour_spans_clock_hours(spark):
    times = [at(1, 9, 50), at(1, 10, 10), at(1, 10, 49, 59), at(1, 10, 50), at(2, 1)]
    p = spark.createDataFrame([(f"T{i}", "a", None, None, None, "1.1.1.1") for i in range(5)] * 2, TRANSACTIONS_RAW_SCHEMA)
    e = spark.createDataFrame([(i, f"T{i}", "Failed" if i == 1 else "Success", t, t) for i, t in enumerate(times)], PAYMENT_EVENTS_SCHEMA)
    r = review.payment_velocity(p, e).selectExpr("Payments", "Peak_Payments", "unix_seconds(Peak_Start)", "Peak_Failed").collect()
    # Three fit in the hour from 9:50 and in that from 10:10; the earlier one is given.
    assert [tuple(x) for x in r] == [(5, 3, int(times[0].timestamp()), 1)]


def test_orphans_are_repaired_only_when_unambiguous(spark):
    b = spark.createDataFrame([(i, *[None] * 5) for i in ("BK-1", "BK-1", "BK_2", "BK-2", None, " ")], BOOKINGS_RAW_SCHEMA)
    p = spark.createDataFrame([("T", i, None, None, "Success", None) for i in ("bk_1 ", "bk_2", "BK_2", "BK_3", "  ", "", None)], TRANSACTIONS_RAW_SCHEMA)
    got = {r.Booking_ID: (r.Candidates, r.Repaired_Booking_ID) for r in review.repair_orphans(p, b).collect()}
    assert got == {"bk_1 ": (1, "BK-1"), "bk_2": (2, None), "BK_3": (0, None), "  ": (0, None)}


def test_lead_times(spark):
    r = [("a", at(1), None, date(2025, 6, 3), None), ("a", at(1), at(2), date(2025, 6, 5), None), ("b", at(1), None, date(2025, 6, 2), None),
         ("c", at(9), None, date(2025, 6, 2), None), ("d", at(9), None, None, None)]
    b = spark.createDataFrame([(i, "MED1", None, None, None, None) for i in "abcd"], BOOKINGS_CLEAN_SCHEMA)
    p = spark.createDataFrame([(f"T{i}", i, None, None, "Success", None) for i in "abcd"], TRANSACTIONS_RAW_SCHEMA)
    got = review.lead_times(b, hotels(spark), p, spark.createDataFrame(r, RESERVATIONS_SCHEMA)).collect()
    assert [tuple(x) for x in got] == [("Town", "Success", 2, 1, 2.5, 2.5)]


def test_ledger_outcomes(spark):
    b = spark.createDataFrame([(i, "MED1", None, None, None, Decimal(10)) for i in "abcd"], BOOKINGS_CLEAN_SCHEMA)
    p = spark.createDataFrame([("T1", "a", None, None, " success", None), ("T1", "a", None, None, " success", None), ("T2", "a", None, None, "Failed", None),
                               ("T3", "b", None, None, "Success", None), ("T4", "c", None, None, None, None)], TRANSACTIONS_RAW_SCHEMA)
    e = spark.createDataFrame([(1, "T3", "Chargeback", at(1), at(1))], PAYMENT_EVENTS_SCHEMA)
    got = {r.Booking_ID: (r.Payments, r.Outcome) for r in review.settle(b, p, e).collect()}
    assert got == {"a": (2, "Success"), "b": (1, "Chargeback"), "c": (1, "Unknown"), "d": (0, "Unpaid")}
