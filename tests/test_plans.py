"""Plans stay on the JVM, push filters and columns to the scan and broadcast only the
checked hotel dimension; approximate answers stay within their stated error."""

import io
import contextlib

from pyspark.sql import functions as F

from folio.plans import reports


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_no_python_in_report_plans(spark, data_root):
    base = f"{data_root}/sf0.001"
    for q in (reports.location_risk, reports.guest_booking_history, reports.payment_funnel, reports.top_shared_ips):
        text = plan(q(spark, base))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan(reports.invalid_ips(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<Transaction_ID:string,Booking_ID:string" in text
    v = reports._view(spark, f"{data_root}/sf0.001").filter(F.col("Booking_ID") == "BK_1000000001").select("Booking_ID")
    assert "PushedFilters: [IsNotNull(Booking_ID), EqualTo(Booking_ID,BK_1000000001)]" in plan(v)


def test_reports_read_only_the_columns_they_need(spark, data_root):
    base = f"{data_root}/sf0.001"
    for q in (reports.revenue_by_status, reports.location_risk, reports.financial_reconciliation, reports.order_value_lift,
              reports.unpaid_bookings, reports.daily_booking_volume, reports.ip_blacklist, reports.payment_funnel):
        assert "Customer_Name" not in plan(q(spark, base))


def test_hotels_are_broadcast(spark, data_root):
    assert "BroadcastExchange" in plan(reports.location_risk(spark, f"{data_root}/sf0.001"))


def test_approximate_guests_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r.Municipality: r.Guests for r in reports.approx_distinct_guests(spark, base).collect()}
    exact = reports._view(spark, base).groupBy("Municipality").agg(F.count_distinct("Customer_Name").alias("n")).collect()
    for r in exact:
        tol = 2 if r.n < 40 else 0.05 * r.n
        assert abs(got[r.Municipality] - r.n) <= tol


def test_quantile_ranks_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    q = {(r.Municipality, r.Hotel_Type): r for r in reports.amount_quantiles(spark, base).collect()}
    amounts = {}
    for r in reports._view(spark, base).filter(F.col("Expected_Revenue").isNotNull()).select("Municipality", "Hotel_Type", "Expected_Revenue").collect():
        amounts.setdefault((r.Municipality, r.Hotel_Type), []).append(float(r.Expected_Revenue))
    for key, values in amounts.items():
        values.sort()
        n = len(values)
        for p, got in ((0.5, q[key].P50), (0.9, q[key].P90), (0.99, q[key].P99)):
            lo = sum(1 for x in values if x < got)
            hi = sum(1 for x in values if x <= got)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1
