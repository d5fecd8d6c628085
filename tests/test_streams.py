"""Streams over a feed delivered in several files: a restart in the middle neither loses
nor repeats events, and results equal the batch computation over the whole feed."""

import datetime as dt
import tempfile

from compare import bag
from folio.operators.feed import current_status, first_received
from folio.sources.releases import current_release
from folio.sources.schemas import PAYMENT_EVENTS_SCHEMA
from folio.streaming import feed as S
from folio.streaming.tables import merge_batches, write_batch


def t(minutes):
    return dt.datetime(2025, 10, 1, 12, 0) + dt.timedelta(minutes=minutes)


# Made-up feed events: (Event_ID, Transaction_ID, Status, Event_Time, Received_At).
FIRST = [
    (1, "TR_A", "Pending", t(0), t(1)),
    (2, "TR_A", "Success", t(5), t(6)),
    (3, "TR_B", " success", t(7), t(8)),
    (3, "TR_B", " success", t(7), t(20)),
    (4, "TR_C", "Chargeback", None, t(21)),
    (5, "TR_B", "CHARGEBACK", t(10), t(200)),
]
SECOND = [
    (2, "TR_A", "Success", t(5), t(30)),
    (6, "TR_A", "Chargeback", t(3), t(300)),
    (7, "TR_D", "Failed", t(40), t(301)),
    (8, "TR_B", "Refunded", t(10), t(302)),
]


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, PAYMENT_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_status_stream_restart(spark):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(spark, feed, "part1", FIRST)
    S.payment_status_stream(spark, f"{feed}/*", state).collect()
    write(spark, feed, "part2", SECOND)
    got = S.payment_status_stream(spark, f"{feed}/*", state).collect()
    again = S.payment_status_stream(spark, f"{feed}/*", state).collect()
    batch = current_status(spark.createDataFrame(FIRST + SECOND, PAYMENT_EVENTS_SCHEMA)).collect()
    assert bag(got) == bag(batch) == bag(again)
    by_id = {r.Transaction_ID: r for r in got}
    assert by_id["TR_A"].Status == "Success" and by_id["TR_A"].Events == 3
    assert by_id["TR_B"].Status == "Refunded" and by_id["TR_B"].Events == 3
    assert "TR_C" not in by_id


def test_lateness_keeps_first_received_copy(spark):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The later copy of event 3 comes first in the file; the earliest copy must count.
    rows = [FIRST[3], FIRST[0], FIRST[1], FIRST[2], FIRST[5]]
    write(spark, feed, "part1", rows)
    got = {r.Day: r for r in S.event_lateness_stream(spark, f"{feed}/*", state).collect()}
    write(spark, feed, "part2", SECOND)
    got = {r.Day: r for r in S.event_lateness_stream(spark, f"{feed}/*", state).collect()}
    day = dt.date(2025, 10, 1)
    assert got[day].Events == 7
    assert got[day].Late_Events == 4
    assert got[day].Max_Delay_Seconds == (t(300) - t(3)).seconds


def test_chargebacks_per_day_and_blacklist(spark):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(spark, feed, "part1", FIRST)
    write(spark, feed, "part2", SECOND)
    days = S.chargebacks_per_day_stream(spark, f"{feed}/*", tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert [(r.Day, r.Chargebacks, r.Payments) for r in days] == [(dt.date(2025, 10, 1), 2, 2)]
    payments = spark.createDataFrame(
        [("TR_A", "BK_1", "PayPal", "US", "Success", " 10.0.0.1 "), ("TR_A", "BK_1", "PayPal", "US", "Success", "10.0.0.1"),
         ("TR_B", "BK_2", "PayPal", "US", "Success", "10,0,0,2"), ("TR_C", "BK_3", "PayPal", "US", "Success", "10.0.0.3")],
        "Transaction_ID string, Booking_ID string, Payment_Method string, Country string, Status string, IP_Address string",
    )
    ips = {r.IP_Address: r for r in S.dynamic_ip_blacklist_stream(spark, f"{feed}/*", payments, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert set(ips) == {"10.0.0.1", "10.0.0.3"}
    assert ips["10.0.0.1"].Chargebacks == 1 and ips["10.0.0.3"].First_Chargeback is None


def test_late_files_and_differing_copies(spark):
    feed, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    write(spark, feed, "part1", [(1, "TR_A", "Chargeback", t(0), t(60)), (2, "TR_B", "Success", t(90000), t(90000))])
    assert [r.Chargebacks for r in S.chargebacks_per_day_stream(spark, f"{feed}/*", state).collect()] == [1]
    # The first copy of event 1 comes in a later file and was no chargeback; event 3 is two months late.
    write(spark, feed, "part2", [(1, "TR_A", "Success", t(0), t(1)), (3, "TR_C", "Chargeback", t(5), t(6))])
    days = S.chargebacks_per_day_stream(spark, f"{feed}/*", state).collect()
    assert [(r.Day, r.Chargebacks, r.Payments) for r in days] == [(dt.date(2025, 10, 1), 1, 1)]


def test_log_keeps_events_once_and_rewrites_only_touched_parts(spark):
    batches, log = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def merge(number, rows):
        write_batch(spark.createDataFrame(rows, PAYMENT_EVENTS_SCHEMA), batches, number)
        got = merge_batches(spark, batches, log, PAYMENT_EVENTS_SCHEMA, first_received, run=10, parts=4)
        return {r.Event_ID: r.Received_At for r in got.collect()}, got.count(), current_release(spark, log)

    got, rows, (first, before) = merge(0, [(i, "TR_A", "Success", t(i), t(i + 5)) for i in (1, 2, 11, 25, 41)])
    assert rows == 5 and set(before) == {"part=0", "part=1", "part=2", "merged"}
    # A new event, and an earlier and a later copy of event 11.
    got, rows, (second, after) = merge(1, [(31, "TR_B", "Failed", t(31), t(32)), (11, "TR_A", "Success", t(11), t(12)), (11, "TR_A", "Success", t(11), t(99))])
    assert rows == 6 and got[11] == t(12) and got[31] == t(32)
    assert {name for name in after if after[name] != before.get(name)} == {"part=1", "part=3", "merged"}
    # Without anything new, nothing is written.
    assert merge_batches(spark, batches, log, PAYMENT_EVENTS_SCHEMA, first_received, run=10, parts=4).count() == 6
    assert current_release(spark, log) == (second, after) and second == first + 1


def test_alerts_join_only_charged_back_payments(spark, monkeypatch):
    feed, joined, enrich = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], S.enrich
    write(spark, feed, "part1", FIRST)
    monkeypatch.setattr(S, "enrich", lambda bookings, hotels, payments: joined.extend(r.Transaction_ID for r in payments.collect()) or enrich(bookings, hotels, payments))
    # Made-up payments, of which those of TR_B and TR_C were charged back.
    payments = spark.createDataFrame(
        [(p, b, "PayPal", "US", "Success", "10.0.0.1") for p, b in (("TR_A", ""), ("TR_B", ""), ("TR_C", "BK_9"))],
        "Transaction_ID string, Booking_ID string, Payment_Method string, Country string, Status string, IP_Address string")
    bookings = spark.createDataFrame([("", "H1"), ("", "H1")], "Booking_ID string, Hotel_ID string").selectExpr("*", "cast(5 as decimal(10,2)) as Total_Amount")
    hotels = spark.createDataFrame([("H1", "Town", "Hotel", "Low")], "Hotel_ID string, Municipality string, Type string, Price_Range string")
    got = S.chargeback_alert_stream(spark, f"{feed}/*", payments, bookings, hotels, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert sorted(joined) == ["TR_B", "TR_C"]
    assert sorted((r.Transaction_ID, r.Municipality or "") for r in got) == [("TR_B", "Town"), ("TR_B", "Town"), ("TR_C", "")]
