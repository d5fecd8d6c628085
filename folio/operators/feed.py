"""The payment status feed in batch: current status per payment and audits against it.

The feed is delivered at least once, so events are first reduced to one copy per Event_ID
(the earliest received). The current status of a payment is its latest event by event
time, ties broken by the greater Event_ID, found with a max over a struct: a partial
aggregation that never gathers a payment's events in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR, whole_units_between
from folio.operators.view import join_spread_nulls

# The statuses of the feed in their canonical spelling.
FEED_STATUSES = ("Pending", "Success", "Failed", "Chargeback", "Refunded")


def canonical_status(c: str | Column) -> Column:
    """Trimmed and matched without case to a canonical status; other text stays trimmed."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    out = t
    for s in reversed(FEED_STATUSES):
        out = F.when(F.lower(t) == F.lit(s.lower()), F.lit(s)).otherwise(out)
    return out


def is_status(c: str | Column, status: str) -> Column:
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.lower(t) == F.lit(status.lower())


def first_received(events: DataFrame) -> DataFrame:
    """One copy per Event_ID, the earliest received."""
    cols = [c for c in events.columns if c != "Event_ID"]
    first = events.groupBy("Event_ID").agg(F.min_by(F.struct(*cols), "Received_At").alias("e"))
    return first.select("Event_ID", *[F.col(f"e.{c}").alias(c) for c in cols])


def usable_address() -> Column:
    """The trimmed address of a payment; NULL if it is empty or holds a comma."""
    ip = F.trim(F.col("IP_Address"))
    return F.when((ip != F.lit("")) & ~F.contains(ip, F.lit(",")), ip)


def payment_addresses(payments: DataFrame) -> DataFrame:
    """Distinct (payment, trimmed address) pairs with a usable address."""
    return payments.select("Transaction_ID", usable_address().alias("IP_Address")).dropna().distinct()


def timed_events(events: DataFrame) -> DataFrame:
    """The events with an event time, status in canonical spelling."""
    return events.filter(F.col("Event_Time").isNotNull()).withColumn("Status", canonical_status("Status"))


def usable_events(events: DataFrame) -> DataFrame:
    """Deduplicated events with an event time, status in canonical spelling."""
    return timed_events(first_received(events))


def current_status(events: DataFrame) -> DataFrame:
    """Per payment: the latest status and its time, the first event time and the event count."""
    return latest_status(first_received(events))


def latest_status(events: DataFrame) -> DataFrame:
    """``current_status`` of events that are there once each."""
    g = timed_events(events).groupBy("Transaction_ID").agg(
        F.max(F.struct("Event_Time", "Event_ID", "Status")).alias("last"),
        F.min("Event_Time").alias("First_Event_Time"),
        F.count(F.lit(1)).alias("Events"),
    )
    return g.select(
        "Transaction_ID",
        F.col("last.Status").alias("Status"),
        F.col("last.Event_Time").alias("Event_Time"),
        "First_Event_Time",
        "Events",
    )


def pending_aging(events: DataFrame) -> DataFrame:
    """Payments whose current status is Pending and the whole hours they have waited by the
    end of the feed (its greatest Received_At, a scalar subquery)."""
    as_of = events.agg(F.max("Received_At")).scalar()
    cur = current_status(events).filter(F.col("Status") == F.lit("Pending"))
    return cur.select(
        "Transaction_ID",
        F.col("Event_Time").alias("Pending_Since"),
        as_of.alias("As_Of"),
    ).withColumn("Age_Hours", whole_units_between("Pending_Since", "As_Of", MICROS_PER_HOUR))


def status_mismatches(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Snapshot payments whose status (trimmed, case ignored) differs from the feed's current
    status; a NULL snapshot status differs."""
    cur = current_status(events).select(
        F.col("Transaction_ID").alias("__t"), F.col("Status").alias("Feed_Status"), F.col("Event_Time").alias("Feed_Event_Time")
    )
    j = payments.join(cur, F.col("Transaction_ID") == F.col("__t"), "inner")
    differs = F.col("Status").isNull() | (F.lower(F.trim(F.col("Status"))) != F.lower(F.col("Feed_Status")))
    return j.filter(differs).select("Transaction_ID", F.col("Status").alias("Snapshot_Status"), "Feed_Status", "Feed_Event_Time")


def merge_status(payments: DataFrame, events: DataFrame) -> DataFrame:
    """The payment snapshot with each status replaced by the feed's current status where the
    feed knows the payment; other payments keep theirs. No row is added or lost."""
    cur = current_status(events).select(F.col("Transaction_ID").alias("__t"), F.col("Status").alias("__feed"))
    j = join_spread_nulls(payments, cur, "Transaction_ID", "__t", "left")
    known = F.col("__feed").isNotNull()
    return j.select(
        "Transaction_ID", "Booking_ID", "Payment_Method", "Country",
        F.when(known, F.col("__feed")).otherwise(F.col("Status")).alias("Status"),
        "IP_Address",
        F.when(known, F.lit("feed")).otherwise(F.lit("snapshot")).alias("Status_Source"),
    )


def chargeback_lag(events: DataFrame) -> DataFrame:
    """Per charged-back payment: its first chargeback, the latest success not after it, and
    the whole days between them."""
    e = usable_events(events)
    first_cb = e.filter(F.col("Status") == F.lit("Chargeback")).groupBy("Transaction_ID").agg(
        F.min("Event_Time").alias("First_Chargeback")
    )
    successes = e.filter(F.col("Status") == F.lit("Success")).select(F.col("Transaction_ID").alias("__t"), F.col("Event_Time").alias("__s"))
    j = first_cb.join(
        successes, (F.col("Transaction_ID") == F.col("__t")) & (F.col("__s") <= F.col("First_Chargeback")), "left"
    )
    g = j.groupBy("Transaction_ID", "First_Chargeback").agg(F.max("__s").alias("Last_Success"))
    return g.select(
        "Transaction_ID", "Last_Success", "First_Chargeback",
        whole_units_between("Last_Success", "First_Chargeback", MICROS_PER_DAY).cast("int").alias("Lag_Days"),
    )
