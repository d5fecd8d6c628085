"""Every report on eight made-up bookings and seven payments, with results worked out by hand."""

import datetime as dt

import pytest

from compare import bag
from folio.operators import quality
from folio.plans import reports, runs
from folio.sources.schemas import BOOKINGS_RAW_SCHEMA, HOTEL_SCHEMA, PAYMENT_EVENTS_SCHEMA, TRANSACTIONS_RAW_SCHEMA
from folio.sources.tables import dimension

HOTELS = [("SAN1", "Borgoluce", "Luxury Hotel", "High"), ("GAL1", "Marescura", "Seaside Resort", "Medium"),
          ("TWO1", "Duecase", "City Hotel", "Medium"), ("TWO1", "Duecase", "City Hotel", "Medium-High")]
ID = "BK_000000000{}".format
SHORT, LOWER, SPACED = "BK_000000005", "bk_0000000008", "BK_0000000008 "
B1 = (ID(1), "SAN1", "Mr. ada gray", "2025-03-01", "2", "1000.00")
B2 = (ID(2), "SAN1", "ben oconnor", "2025-03-31", " 4", "2500.00")
B3 = (ID(3), "GAL1", "cleo ann dunn", "2025-04-02", "1", "100.00")
B4 = (ID(4), "H_UNK", "ada gray", "2025-13-01", "-1", "-160.00")
B5 = (SHORT, "gal1", "", "2025/03/01", "two", "12,50")
B6 = (None, "GAL1", None, None, None, None)
B8 = (LOWER, "TWO1", "dan ely III", "2026-03-01", "3.0", "300.00")
BOOKINGS = [B1, B2, B3, B4, B5, B6, B3, B8]
T = "TR_000000000{}".format
P1 = (T(1), ID(1), "PayPal", "US", "Chargeback", "1.1.1.1")
P2 = (T(2), ID(2), "Credit Card", "IT", "Success", "1.1.1.1")
P3 = (T(3), ID(3), "Credit Card", "IT", "Failed", "2.2.2.2")
P4 = (T(4), ID(3), "Credit Card", "IT", "Success", "2.2.2.2")
P5 = ("TX_0000000005", SPACED, "PayPal", None, "Success", "3,3,3,3")
P6 = (None, None, None, "RU", "failed", None)
P7 = (T(7), LOWER, "Bank Transfer", "RU", "Success", "")
PAYMENTS = [P1, P2, P3, P4, P5, P6, P7]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


EVENTS = [
    (1, T(1), "Success", at("2025-03-02 10:00"), at("2025-03-02 10:01")), (2, T(1), "chargeback ", at("2025-04-05 09:00"), at("2025-04-05 09:01")),
    (2, T(1), "chargeback ", at("2025-04-05 09:00"), at("2025-04-06 00:00")), (3, T(2), "Pending", at("2025-04-01 00:30"), at("2025-04-01 00:31")),
    (4, T(3), "Chargeback", None, at("2025-04-02 00:00")), (5, "TR_elsewhere", "Success", at("2025-04-02 00:00"), at("2025-04-02 00:00")),
]

ADA, BEN, CLEO, DAN = "Ada Gray", "Ben O'Connor", "Cleo Ann dunn", "Dan Ely III"
MAR, APR, NEXT = "2025-03-01", "2025-04-01", "2026-03-01"
CASES = {
    "invalid_booking_ids": [B5, B6],
    "invalid_transaction_ids": [P5, P6],
    "invalid_payment_booking_ids": [P5, P6],
    "malformed_dates": [B5, B6, B8],
    "unparseable_dates": [("2025-13-01", None, None, None), ("2025/03/01", None, None, None), (None, None, None, None)],
    "invalid_nights": [B4, B6],
    "invalid_amounts": [B4, B5, B6],
    "invalid_ips": [P5, P6, P7],
    "duplicate_bookings": [(ID(3), 2)],
    "duplicate_transactions": [],
    "multi_token_names": [(ID(3), "cleo ann dunn", CLEO)] * 2 + [(LOWER, "dan ely III", "Dan Ely iii")],
    "surname_candidates": [("Ben Oconnor",)],
    "distinct_values": [("Hotel_ID", v) for v in ("SAN1", "GAL1", "H_UNK", "gal1", "TWO1")]
    + [("Customer_Name", v) for v in ("Mr. ada gray", "ben oconnor", "cleo ann dunn", "ada gray", "", None, "dan ely III")]
    + [("Payment_Method", v) for v in ("PayPal", "Credit Card", "Bank Transfer", None)] + [("Country", v) for v in ("US", "IT", "RU", None)]
    + [("Status", v) for v in ("Chargeback", "Success", "Failed", "failed")],
    "unknown_hotel_count": [(1, 1)],
    "missing_name_count": [(2,)],
    "analytics_view_known_hotels": [
        (ID(1), ADA, "US", MAR, 2, "Borgoluce", "Luxury Hotel", "High", 1000, T(1), "PayPal", "Chargeback", "1.1.1.1"),
        (ID(2), BEN, "IT", "2025-03-31", 4, "Borgoluce", "Luxury Hotel", "High", 2500, T(2), "Credit Card", "Success", "1.1.1.1"),
        *[(ID(3), CLEO, "IT", "2025-04-02", 1, "Marescura", "Seaside Resort", "Medium", 100, t, "Credit Card", s, "2.2.2.2") for t, s in ((T(3), "Failed"), (T(4), "Success"))] * 2,
        (None, None, None, None, None, "Marescura", "Seaside Resort", "Medium", None, None, None, None, None),
        *[(LOWER, DAN, "RU", NEXT, 3, "Duecase", "City Hotel", band, 300, T(7), "Bank Transfer", "Success", "") for band in ("Medium", "Medium-High")],
    ],
    "guest_risk": [(ADA, "US", MAR, 2, 1000, "PayPal", "1.1.1.1")],
    "ip_blacklist": [("1.1.1.1",)],
    "blacklisted_ip_activity": [("1.1.1.1", ADA, "Borgoluce", MAR, 1000, "Chargeback"), ("1.1.1.1", BEN, "Borgoluce", "2025-03-31", 2500, "Success")],
    "revenue_by_status": [(3300, 200, 1000, 0)],
    "average_order_value": [("Success", 5, 660, 3300), ("Failed", 2, 100, 200), ("Chargeback", 1, 1000, 1000), (None, 3, None, None)],
    "orphan_payment_count": [(0,)],
    "ip_identity_reuse": [("1.1.1.1", 2, 2, 1, 2, False)],
    "join_loss_audit": [("Unknown Hotel", 1, None), ("gal1", 1, None)],
    "revenue_per_night": [(ID(1), 2, 1000, 500)],
    "chargeback_profile": [("US", "PayPal", 1, 1000, 2)],
    "chargeback_cadence": [(MAR, 1, 1000)],
    "payment_outcome_rates": [("Borgoluce", False, 2, 50, 50, 28.57), ("Marescura", False, 5, 40, 40, 50), ("Duecase", False, 2, 100, 0, 0),
                              (None, False, 2, 0, 0, None), (None, True, 11, 45.45, 27.27, 26.67)],
    "order_value_lift": [("Success", 660, 660, 0), ("Failed", 100, 660, -84.8), ("Chargeback", 1000, 660, 51.5), (None, None, 660, None)],
    "monthly_revenue_by_town": [("Borgoluce", MAR, 2, 2500, 2500), ("Marescura", APR, 4, 200, 200), ("Duecase", NEXT, 2, 600, 600)],
    "raw_bookings_profile": [("Booking_ID", 8, 1, 0, 0, 6, 13), ("Hotel_ID", 8, 0, 0, 0, 5, 5), ("Customer_Name", 8, 1, 1, 0, 6, 13), ("Booking_Date", 8, 1, 0, 0, 6, 10),
                             ("Nights", 8, 1, 0, 1, 6, 3), ("Total_Amount", 8, 1, 0, 0, 6, 7)],
    "hotel_master_duplicates": [("TWO1", 2, ("Medium", "Medium-High"))],
    "double_paid_bookings": [(ID(3), 2, 2, ("Failed", "Success"))],
    "retry_recovery": [(ID(3), 1, True, True)],
    "revenue_rollup": [
        (0, None, None, 11, 3300, 200, 1000, 4500),
        *[(level, kind, town if level == 2 else None, *sums) for level in (1, 2) for kind, town, *sums in (
            ("Luxury Hotel", "Borgoluce", 2, 2500, 0, 1000, 3500), ("Seaside Resort", "Marescura", 5, 200, 200, 0, 400), ("City Hotel", "Duecase", 2, 600, 0, 0, 600), (None, None, 2, 0, 0, 0, None))],
    ],
    "location_risk": [("Marescura", "Seaside Resort", 2, 200, 2, 200, 0, 0, 50), ("Borgoluce", "Luxury Hotel", 1, 2500, 0, 0, 1, 1000, 28.57),
                      ("Duecase", "City Hotel", 2, 600, 0, 0, 0, 0, 0), (None, None, 0, 0, 0, 0, 0, 0, None)],
    "daily_booking_volume": [(MAR, 1, 1000, 1000), ("2025-03-31", 1, 2500, 2500), ("2025-04-02", 2, 200, 2700), (NEXT, 1, 300, 300)],
    "room_nights_by_hotel_month": [("SAN1", MAR, 2, 6, 3), ("GAL1", APR, 2, 2, 1), ("TWO1", NEXT, 1, 3, 3)],
    "payment_coverage_by_hotel": [("SAN1", 2, 0, 2, 0, 0), ("GAL1", 3, 1, 0, 2, 0), ("Unknown Hotel", 1, 1, 0, 0, 0), ("gal1", 1, 1, 0, 0, 0), ("TWO1", 1, 0, 1, 0, 0)],
    "unpaid_bookings": [(ID(4), "Unknown Hotel", None, None), (SHORT, "gal1", None, None), (None, "GAL1", None, None)],
    "country_method_risk": [("US", "PayPal", 1, 0, 1, 0, 100), ("IT", "Credit Card", 5, 2, 0, 40, 0), ("RU", "Bank Transfer", 2, 0, 0, 0, 0)],
    "guest_booking_history": [(ADA, 2, 1, 0, 1, MAR, MAR), (BEN, 1, 1, 2500, 0, "2025-03-31", "2025-03-31"), (CLEO, 1, 1, 200, 0, "2025-04-02", "2025-04-02"), (DAN, 1, 1, 600, 0, NEXT, NEXT)],
    "top_shared_ips": [(1, "1.1.1.1", 2, 1, 2), (2, "2.2.2.2", 1, 0, 1), (3, "3,3,3,3", 1, 0, 0)],
    "pending_payments_aging": [(T(2), at("2025-04-01 00:30"), at("2025-04-06 00:00"), 119)],
    "status_mismatch_audit": [(T(2), "Success", "Pending", at("2025-04-01 00:30"))],
    "chargeback_lag": [(T(1), at("2025-03-02 10:00"), at("2025-04-05 09:00"), 33)],
    "merge_payment_status": [(*P1, "feed"), (*P2[:4], "Pending", P2[5], "feed"), *[(*p, "snapshot") for p in (P3, P4, P5, P6, P7)]],
    "chargeback_alert_stream": [(2, T(1), at("2025-04-05 09:00"), ID(1), "1.1.1.1", "US", "Borgoluce", 1000), *[(4, T(3), None, ID(3), "2.2.2.2", "IT", "Marescura", 100)] * 2],
    "audit_bookings_job": [
        (SHORT, "invalid_id", SHORT), (None, "invalid_id", None), (ID(3), "duplicate_id", ID(3)), (SHORT, "missing_name", ""), (None, "missing_name", None),
        *[(b[0], "malformed_date", b[3]) for b in (B5, B6, B8)], *[(b[0], "unparseable_date", b[3]) for b in (B4, B5, B6)],
        *[(b[0], "invalid_nights", b[4]) for b in (B4, B6)], *[(b[0], "invalid_amount", b[5]) for b in (B4, B5, B6)], (ID(4), "unknown_hotel", "H_UNK"),
    ],
    "audit_transactions_job": [
        *[(p[0], "invalid_id", p[0]) for p in (P5, P6)], *[(p[0], "invalid_booking_ref", p[1]) for p in (P5, P6)],
        *[(p[0], "invalid_ip", p[5]) for p in (P5, P6, P7)], (P5[0], "orphan", SPACED),
    ],
}
# Reports whose rows come in a set order.
ORDERED = ("location_risk", "top_shared_ips", "blacklisted_ip_activity")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bookings")
    for name, rows, schema in (("hotel_master", HOTELS, HOTEL_SCHEMA), ("bookings_raw", BOOKINGS, BOOKINGS_RAW_SCHEMA),
                               ("transactions_raw", PAYMENTS, TRANSACTIONS_RAW_SCHEMA), ("payment_events", EVENTS, PAYMENT_EVENTS_SCHEMA)):
        dimension(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", CASES)
def test_report(spark, base, name):
    report = getattr(reports, "chargeback_lag_days" if name == "chargeback_lag" else name, None) or getattr(runs, name)
    got = report(spark, base).collect()
    assert bag(got) == bag(CASES[name])
    if name in ORDERED:
        assert [r[:2] for r in got] == [r[:2] for r in CASES[name]]


def test_guests_at_risk_by_revenue(spark, tmp_path):
    amounts = ["50.00", None, "900.00", "70.00"]
    rows = [(ID(i), "SAN1", "ada gray", MAR, "2", amount) for i, amount in enumerate(amounts)]
    payments = [(T(i), ID(i), "PayPal", "US", status, "1.1.1.1") for i in range(4) for status in (["Chargeback"] if i else ["Chargeback", "Success"])]
    for name, table, schema in (("hotel_master", HOTELS, HOTEL_SCHEMA), ("bookings_raw", rows, BOOKINGS_RAW_SCHEMA), ("transactions_raw", payments, TRANSACTIONS_RAW_SCHEMA)):
        dimension(spark, table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [r.Expected_Revenue and int(r.Expected_Revenue) for r in reports.guest_risk(spark, str(tmp_path)).collect()] == [900, 70, 50, None]


def test_month_with_no_amount_confirms_nothing(spark, tmp_path):
    for name, table, schema in (("hotel_master", HOTELS, HOTEL_SCHEMA), ("bookings_raw", [(ID(1), "SAN1", "ada gray", MAR, "2", None)], BOOKINGS_RAW_SCHEMA),
                                ("transactions_raw", [(T(1), ID(1), "PayPal", "US", "Success", "1.1.1.1")], TRANSACTIONS_RAW_SCHEMA)):
        dimension(spark, table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert bag(reports.monthly_revenue_by_town(spark, str(tmp_path)).collect()) == bag([("Borgoluce", MAR, 1, 0, 0)])


def test_ids_of_the_right_length_pass(spark):
    ids = ["BKabcdefghijk", "bk_12345678901"[:13], "BK-1234567890", "BK_12345678901", "XK_1234567890", ""]
    rows = spark.createDataFrame([(i,) for i in ids], "Booking_ID string")
    assert {r[0] for r in quality.invalid_ids(rows, "Booking_ID", "BK", 11).collect()} == set(ids[3:])
