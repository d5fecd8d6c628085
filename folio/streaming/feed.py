"""Structured Streaming jobs over the payment status feed.

The feed is read as a file stream with a declared schema. Delivery is at least once and may be
weeks late, so an event log keeps the first received copy of each event, whenever its copies come.
The checkpoint plus per-batch folders make a restart resume without loss or double counting. Each job runs until the available input is consumed
and returns its result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.expressions import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date, whole_units_between
from folio.operators.feed import first_received, is_status, latest_status, payment_addresses
from folio.operators.history import one_event_each, refused_payments
from folio.operators.view import broadcast_if_small, enrich
from folio.sources.schemas import PAYMENT_EVENTS_SCHEMA
from folio.streaming.tables import init_table, merge_batches, write_batch

# Events later than this (Received_At minus Event_Time) count as late.
LATE_LIMIT_MICROS = MICROS_PER_HOUR
# Up to so many IDs of charged-back payments are sent to every executor, about 100 MB.
ALERT_BROADCAST = 2_000_000


def stream_path(path: str) -> str:
    """A file stream watches a folder; a single ``.parquet`` file is watched through a glob."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYMENT_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def received_events(spark: SparkSession, feed_path: str, state_dir: str, max_files_per_trigger: int | None = None,
                    once: Callable[[DataFrame], DataFrame] = first_received) -> DataFrame:
    """All events that the feed has delivered so far, each once: by its first received copy, or as ``once`` tells.

    Takes in the files that arrived since the last call, and merges their events into the log of all.
    So neither the order of files nor how late a copy comes makes a difference, and nothing is held
    in stream state."""
    batches = f"{state_dir}/events"
    init_table(spark, batches, PAYMENT_EVENTS_SCHEMA)
    query = (
        read_feed(spark, feed_path, max_files_per_trigger).writeStream
        .foreachBatch(lambda events, batch: write_batch(once(events), batches, batch))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge_batches(spark, batches, f"{state_dir}/log", PAYMENT_EVENTS_SCHEMA, once)


def payment_status_stream(spark: SparkSession, feed_path: str, state_dir: str) -> DataFrame:
    """Current status of every payment from the feed: latest event by event time (ties to
    the greater Event_ID), first event time and number of distinct events."""
    return latest_status(received_events(spark, feed_path, state_dir))


def chargebacks_per_day_stream(spark: SparkSession, feed_path: str, state_dir: str) -> DataFrame:
    """Chargeback events and distinct charged-back payments per UTC day of event time."""
    events = received_events(spark, feed_path, state_dir).filter(F.col("Event_Time").isNotNull() & is_status("Status", "Chargeback"))
    return events.groupBy(utc_date("Event_Time").alias("Day")).agg(
        F.count(F.lit(1)).alias("Chargebacks"), F.countDistinct("Transaction_ID").alias("Payments"))


def dynamic_ip_blacklist_stream(spark: SparkSession, feed_path: str, payments: DataFrame, state_dir: str) -> DataFrame:
    """Addresses of charged-back payments, growing as chargebacks arrive: first chargeback
    time and number of distinct chargeback events per address."""
    events = received_events(spark, feed_path, state_dir).filter(is_status("Status", "Chargeback"))
    return events.join(payment_addresses(payments), "Transaction_ID").groupBy("IP_Address").agg(
        F.min("Event_Time").alias("First_Chargeback"), F.count(F.lit(1)).alias("Chargebacks"))


def alert_context(payments: DataFrame, v: DataFrame) -> DataFrame:
    """Per payment ID, what an alert shows: its view rows where the view has any, else its
    payment rows with no hotel or revenue."""
    in_view = v.filter(F.col("Transaction_ID").isNotNull()).select(
        "Transaction_ID", "Booking_ID", "IP_Address", "Country", "Municipality", "Expected_Revenue"
    )
    only_payment = payments.filter(F.col("Transaction_ID").isNotNull()).join(
        in_view.select("Transaction_ID").distinct(), "Transaction_ID", "left_anti"
    ).select(
        "Transaction_ID", "Booking_ID", "IP_Address", "Country",
        F.lit(None).cast("string").alias("Municipality"), F.lit(None).cast("decimal(10,2)").alias("Expected_Revenue"),
    )
    return in_view.unionByName(only_payment)


def chargeback_alert_stream(spark: SparkSession, feed_path: str, payments: DataFrame, bookings: DataFrame, hotels: DataFrame, state_dir: str) -> DataFrame:
    """One alert per chargeback event (per matching view or payment row). The view is made of charged-back payments only."""
    events = received_events(spark, feed_path, state_dir).filter(is_status("Status", "Chargeback"))
    charged = payments.join(broadcast_if_small(events.select("Transaction_ID").distinct(), ALERT_BROADCAST), "Transaction_ID", "left_semi")
    return events.join(alert_context(charged, enrich(bookings, hotels, charged)), "Transaction_ID", "left").select(
        "Event_ID", "Transaction_ID", "Event_Time", "Booking_ID", "IP_Address", "Country", "Municipality", "Expected_Revenue")


def event_lateness_stream(spark: SparkSession, feed_path: str, state_dir: str, late_micros: int = LATE_LIMIT_MICROS) -> DataFrame:
    """Per UTC day of event time: distinct events, events more than the limit late, and the
    largest delay in whole seconds, counting each event by its first received copy."""
    delay = F.unix_micros("Received_At") - F.unix_micros("Event_Time")
    events = received_events(spark, feed_path, state_dir).filter(F.col("Event_Time").isNotNull())
    return events.groupBy(utc_date("Event_Time").alias("Day")).agg(
        F.count(F.lit(1)).alias("Events"),
        F.count_if(delay > F.lit(late_micros)).cast("long").alias("Late_Events"),
        F.max(whole_units_between("Event_Time", "Received_At", MICROS_PER_SECOND)).cast("long").alias("Max_Delay_Seconds"),
    )


def blocked_payments_stream(spark: SparkSession, feed_path: str, payments: DataFrame, v: DataFrame, state_dir: str) -> DataFrame:
    """Payments for luxury hotels to refuse, since their address had a chargeback in the 90 days before. A block
    ends by itself, as only chargebacks of that time count. Every payment is judged by what was received before it
    was attempted, so a restart or a late file neither loses nor repeats a refusal."""
    return refused_payments(received_events(spark, feed_path, state_dir, once=one_event_each), payments, v)
