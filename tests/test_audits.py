"""Hand-derived cases for audits, the view and the revenue formulas."""

from decimal import Decimal

from folio.operators import fraud, quality, revenue, view
from folio.sources.schemas import BOOKINGS_CLEAN_SCHEMA, HOTEL_SCHEMA, TRANSACTIONS_RAW_SCHEMA


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "Booking_ID string")


def test_orphan_count_not_in_rules(spark):
    children = keys(spark, ["a", "b", None])
    assert quality.orphan_count(children, keys(spark, ["a"])).first()[0] == 1
    assert quality.orphan_count(children, keys(spark, ["a", None])).first()[0] == 0
    assert quality.orphan_count(children, keys(spark, [])).first()[0] == 3


def test_duplicates_number_surplus_rows(spark):
    df = keys(spark, ["x", "x", "x", "y", None, None])
    got = sorted((r[0] or "", r[1]) for r in quality.duplicates(df, "Booking_ID").collect())
    assert got == [("", 2), ("x", 2), ("x", 3)]


def test_surplus_rows_in_pieces(spark):
    df = spark.range(25).selectExpr("'k' AS Booking_ID")
    got = sorted(r.row_number for r in quality.surplus_rows(df, "Booking_ID", chunk=4).collect())
    assert got == list(range(2, 26))


def _view(spark, bookings, payments, hotels=(("SAN1", "Borgoluce", "Luxury Hotel", "High"),)):
    b = spark.createDataFrame(bookings, BOOKINGS_CLEAN_SCHEMA)
    p = spark.createDataFrame(payments, TRANSACTIONS_RAW_SCHEMA)
    h = spark.createDataFrame(list(hotels), HOTEL_SCHEMA)
    return b, h, p, view.enrich_counted(b, h, p)


def test_unpaid_booking_is_kept_and_counted(spark):
    _, _, _, v = _view(spark, [("BK_1", "SAN1", "A B", None, 1, Decimal("100.00"))], [])
    assert v.count() == 1
    assert revenue.revenue_buckets(v).first().Revenue_Unpaid == Decimal("100.00")


def test_reconciliation_exposes_fanout_and_unlisted_status(spark):
    b, _, _, v = _view(
        spark,
        [("BK_1", "SAN1", "A B", None, 1, Decimal("100.00")), ("BK_2", "SAN1", "C D", None, 1, Decimal("100.00"))],
        [("T1", "BK_1", "PayPal", "IT", "Success", "1"), ("T2", "BK_1", "PayPal", "IT", "Success", "1"),
         ("T3", "BK_2", "PayPal", "IT", "Pending", "1")],
    )
    r = revenue.reconcile(v, b).first()
    assert (r.View_Revenue_Totals, r.Bookings_Clean_Totals) == (Decimal("200.00"), Decimal("200.00"))


def test_empty_ids_pair_up_and_add_up(spark):
    bookings = [(i, "SAN1", "A B", None, 1, Decimal("10.00")) for i in ["", None, "BK_1"] for _ in range(70)]
    payments = [(f"T{n}", i, "PayPal", "IT", "Success", "1") for n, i in enumerate(["", None, "BK_1"] * 3)]
    b, h, p, totals = _view(spark, bookings, payments)
    v = view.enrich(b, h, p)
    # 70 bookings by 3 payments for each of the two IDs that match, and 70 that never match.
    assert v.count() == 70 * 3 * 2 + 70
    assert v.filter("Booking_ID = ''").groupBy("Transaction_ID").count().filter("count = 70").count() == 3
    assert totals.count() == 3 * 70
    assert revenue.revenue_buckets(totals).first()[:1] == (Decimal("4200.00"),)
    assert revenue.order_value(totals).agg({"Total_Bookings": "sum"}).first()[0] == v.count()


def test_segment_risk_with_only_null_amount(spark):
    _, _, _, v = _view(spark, [("BK_1", "SAN1", "A B", None, 1, None)], [("T1", "BK_1", "PayPal", "IT", "Success", "1")])
    r = revenue.segment_risk(v).first()
    assert r.Revenue_Confirmed is None and r.Revenue_Lost == Decimal("0.00") and r.Risk_Rate_Percentage is None


def test_order_value_skips_null_amounts(spark):
    _, _, _, v = _view(
        spark,
        [("BK_1", "SAN1", "A", None, 1, Decimal("10")), ("BK_2", "SAN1", "B", None, 1, Decimal("20")), ("BK_3", "SAN1", "C", None, 1, None)],
        [(f"T{i}", f"BK_{i}", "PayPal", "IT", "Success", "1") for i in (1, 2, 3)],
    )
    r = revenue.order_value(v).first()
    assert (r.Total_Bookings, r.AOV, r.Total_Expected_Revenue) == (3, 15.0, 30.0)


def test_funnel_without_chargebacks(spark):
    _, _, _, v = _view(spark, [("BK_1", "SAN1", "A", None, 1, Decimal("10.04"))], [("T1", "BK_1", "PayPal", "IT", "Success", "1")])
    rows = {r.Step: r for r in revenue.funnel(v).collect()}
    assert rows["3. Net Revenue"].Total_Transactions == 1 and rows["3. Net Revenue"].Volume_EUR is None
    assert rows["2. Authorized Payments"].Volume_EUR == 10.0


def test_funnel_rounds_before_subtracting(spark):
    bookings = [("BK_1", "SAN1", "A", None, 1, Decimal("10.05")), ("BK_2", "SAN1", "B", None, 1, Decimal("1.05"))]
    payments = [("T1", "BK_1", "PayPal", "IT", "Success", "1"), ("T2", "BK_2", "PayPal", "IT", "Chargeback", "1")]
    _, _, _, v = _view(spark, bookings, payments)
    net = {r.Step: r for r in revenue.funnel(v).collect()}["3. Net Revenue"]
    assert net.Volume_EUR == 9.0


def test_blacklist_matches_empty_but_not_null(spark):
    bookings = [(f"BK_{i}", "SAN1", "A", None, 1, Decimal("10")) for i in range(4)]
    payments = [("T0", "BK_0", "PayPal", "US", "Chargeback", ""), ("T1", "BK_1", "PayPal", "US", "Success", ""),
                ("T2", "BK_2", "PayPal", "US", "Chargeback", None), ("T3", "BK_3", "PayPal", "US", "Success", None)]
    b, h, p, _ = _view(spark, bookings, payments)
    listed = fraud.ip_blacklist(view.enrich(b, h, p))
    hits = fraud.linked_activity(view.enrich(b, h, fraud.payments_from(p, listed))).collect()
    assert sorted(r.Transaction_Status for r in hits) == ["Chargeback", "Success"]


def test_rounding_is_exact_half_up(spark):
    from pyspark.sql import functions as F
    from folio.functions.expressions import round_ratio

    df = spark.createDataFrame([(Decimal("1.005"), Decimal("1")), (Decimal("-1.005"), Decimal("1")), (Decimal("2"), Decimal("3"))],
                               "n decimal(10,3), d decimal(10,0)")
    got = [r[0] for r in df.select(round_ratio(F.col("n") * 1000, F.col("d") * 1000, 2)).collect()]
    assert got == [1.01, -1.01, 0.67]
