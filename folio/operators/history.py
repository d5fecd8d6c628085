"""Bookings and payments as they were known at some time: month-end states, features of payments, refusals
of payments from blocked addresses, and revenue spread over the nights of a stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.expressions import MICROS_PER_DAY, blank, utc_date
from folio.operators.asof import frequent_values, known_before
from folio.operators.feed import canonical_status, is_status, payment_addresses, usable_address
from folio.operators.review import OUTCOMES

# An address stays blocked for so long after a chargeback.
BLOCK_DAYS = 90
STATES = (*OUTCOMES, "Unknown")


def _rank(status: Column) -> Column:
    """The place of a status among the outcomes; a booking has the outcome of its payment with the least."""
    return F.coalesce(*[F.when(status == s, F.lit(i)) for i, s in enumerate(OUTCOMES)], F.lit(len(OUTCOMES)))


def month_end_revenue(bookings: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """Per month and outcome, the bookings and their revenue by the events received until the month's end.

    Only changes are followed: how many payments of a booking enter and leave each status in a month, then which
    bookings enter and leave each outcome. So no booking is repeated for months in which nothing happened to it."""
    month = F.trunc(utc_date("Received_At"), "month").alias("Month")
    months = events.select(month).distinct()
    latest = (
        events.filter("Event_Time IS NOT NULL").withColumn("Status", canonical_status("Status")).groupBy("Transaction_ID", month)
        .agg(F.max(F.struct("Event_Time", "Event_ID", "Status")).alias("last"))
    )
    so_far = Window.partitionBy("Transaction_ID").orderBy("Month")
    known = latest.withColumn("last", F.max("last").over(so_far)).withColumn("rank", _rank(F.col("last.Status"))).withColumn("before", F.lag("rank").over(so_far))
    # A payment listed twice counts twice wherever it enters or leaves, so whether a status has any payments stays the same.
    refs = payments.filter(~blank("Booking_ID")).select("Transaction_ID", "Booking_ID").dropna()
    moves = [F.sum((F.col("rank") == i).cast("int") - F.coalesce((F.col("before") == i).cast("int"), F.lit(0))).alias(f"s{i}") for i in range(len(STATES))]
    # The payments that a booking has in each status after a month's changes.
    each = Window.partitionBy("Booking_ID").orderBy("Month")
    held = refs.join(known, "Transaction_ID").groupBy("Booking_ID", "Month").agg(*moves)
    outcome = F.coalesce(*[F.when(F.sum(f"s{i}").over(each) > 0, F.lit(s)) for i, s in enumerate(STATES)])
    changes = held.select("Booking_ID", "Month", outcome.alias("Outcome")).withColumn("left", F.lag("Outcome").over(each)).filter("NOT Outcome <=> left")
    amount = F.coalesce("Total_Amount", F.lit(0))
    steps = (
        changes.join(bookings.select("Booking_ID", amount.alias("amount")), "Booking_ID")
        .select("Month", "amount", F.inline(F.array(F.struct(F.col("Outcome"), F.lit(1).alias("step")), F.struct(F.col("left").alias("Outcome"), F.lit(-1).alias("step")))))
        .groupBy("Month", "Outcome").agg(F.sum("step").alias("n"), F.sum(F.col("amount") * F.col("step")).alias("r"))
    )
    until = Window.partitionBy("Outcome").orderBy("Month")
    return (
        months.withColumn("Outcome", F.explode(F.array(*map(F.lit, STATES)))).join(steps, ["Month", "Outcome"], "left")
        .select("Month", "Outcome", F.sum("n").over(until).alias("Bookings"), F.sum("r").over(until).cast("decimal(20,2)").alias("Revenue"))
        .filter("Bookings > 0")
    )


def earned_by_night(ledger: DataFrame, reservations: DataFrame) -> DataFrame:
    """Rooms and revenue per hotel and night. A booking's amount is spread evenly over its nights, in whole cents, the
    cents left over going to the first ones; without a stay, all of it counts under a NULL night.

    A stay is put down as what changes on its first night, after the nights with a cent more, and on its last day.
    Summing up these changes gives every night, however long the stays are."""
    stays = reservations.groupBy(F.col("Booking_ID").alias("__ref")).agg(F.max(F.struct("Changed_At", "Check_In", "Created_At", "Check_Out")).alias("r"))
    booked = ledger.join(stays, F.col("Booking_ID") == F.col("__ref"), "left").select(
        "Hotel_ID", "Outcome", F.coalesce((F.col("Total_Amount") * 100).cast("long"), F.lit(0)).alias("cents"),
        F.col("r.Check_In").alias("first"), F.date_diff("r.Check_Out", "r.Check_In").alias("nights"))
    has_stay = F.coalesce(F.col("nights") > 0, F.lit(False))

    def sums(cents: str) -> list[Column]:
        return [F.sum("rooms").alias("rooms"), *[F.sum(F.when(F.col("Outcome") == o, F.col(cents)).otherwise(0)).alias(o) for o in ("Success", "Chargeback")]]

    rest = F.col("cents") % F.col("nights")
    each = ((F.col("cents") - rest) / F.col("nights")).cast("long")
    steps = [(F.col("first"), 1, each + F.when(rest > 0, 1).otherwise(0)), (F.date_add("first", rest.cast("int")), 0, F.when(rest > 0, -1).otherwise(0)), (F.date_add("first", F.col("nights")), -1, -each)]
    changes = (
        booked.filter(has_stay).select("Hotel_ID", "Outcome", F.inline(F.array(*[F.struct(day.alias("day"), F.lit(rooms).alias("rooms"), cents.cast("long").alias("step")) for day, rooms, cents in steps])))
        .groupBy("Hotel_ID", "day").agg(*sums("step"))
    )
    hotel = Window.partitionBy("Hotel_ID").orderBy("day")
    nights = (
        changes.select("Hotel_ID", "day", F.lead("day").over(hotel).alias("until"), *[F.sum(c).over(hotel).alias(c) for c in ("rooms", "Success", "Chargeback")]).filter("rooms > 0")
        .withColumn("Night", F.explode(F.sequence("day", F.date_sub("until", 1))))
    )
    others = booked.filter(~has_stay).withColumn("rooms", F.lit(1)).groupBy("Hotel_ID").agg(*sums("cents")).withColumn("Night", F.lit(None).cast("date"))
    columns = ("Hotel_ID", "Night", "rooms", "Success", "Chargeback")
    return nights.select(*columns).unionByName(others.select(*columns)).select(
        "Hotel_ID", "Night", F.col("rooms").alias("Rooms"),
        *[(F.col(o).cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias(name) for o, name in (("Success", "Revenue_Confirmed"), ("Chargeback", "Revenue_At_Risk"))])


def payment_facts(bookings: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """One row per payment with an event time: when it was made, when the feed first told of it, of its failure and of its
    chargeback (microseconds), and its address, hotel and guest."""
    first = lambda status: F.unix_micros(F.min(F.when(is_status("Status", status), F.col("Received_At"))))
    times = events.groupBy("Transaction_ID").agg(
        F.unix_micros(F.min("Event_Time")).alias("at"), F.unix_micros(F.min("Received_At")).alias("seen"),
        first("Failed").alias("failed"), first("Chargeback").alias("charged"))
    # Payments without a booking are dealt by their own ID, or all of them would meet in one task.
    no_booking = blank("Booking_ID")
    paid = payments.filter("Transaction_ID IS NOT NULL").select(
        "Transaction_ID", usable_address().alias("Address"), no_booking.alias("alone"), F.when(no_booking, F.col("Transaction_ID")).otherwise(F.col("Booking_ID")).alias("ref"))
    booked = bookings.select(F.col("Booking_ID").alias("found"), "Hotel_ID", "Customer_Name")
    return (
        paid.join(booked, F.col("ref") == F.col("found"), "left").groupBy("Transaction_ID")
        .agg(F.min("Address").alias("Address"), F.min_by(F.struct("Hotel_ID", "Customer_Name"), F.when(~F.col("alone"), F.col("found"))).alias("b"))
        .join(times.filter("at IS NOT NULL"), "Transaction_ID")
        .select(*times.columns, "Address", F.col("b.Hotel_ID").alias("Hotel"), F.col("b.Customer_Name").alias("Guest"))
    )


def payment_features(facts: DataFrame) -> DataFrame:
    """For each payment, how many others from its address, for its hotel and of its guest were known when it was made,
    and how many of them had failed or been charged back by then. Its own later chargeback is the label.

    ``facts`` are those of ``payment_facts``; they are read several times, so they should be a written table."""
    kinds = {"Payments": "seen", "Failures": "failed", "Chargebacks": "charged"}
    wanted = {"Address": tuple(kinds), "Hotel": ("Payments", "Chargebacks"), "Guest": ("Payments", "Chargebacks")}
    frequent = frequent_values(facts, list(wanted))
    own = {f"own_{kind}": F.coalesce((F.col(time) < F.col("at")).cast("int"), F.lit(0)) for kind, time in kinds.items()}
    found = facts.select("Transaction_ID", "at", *wanted, F.col("charged").isNotNull().alias("Charged_Back"), *[c.alias(name) for name, c in own.items()])
    for key, counted in wanted.items():
        names = [f"{key}_{kind}" for kind in counted]
        marks = facts.select(key, F.inline(F.array(*[
            F.struct(F.col(kinds[kind]).alias("at"), *[F.lit(int(kind == other)).cast("long").alias(f"{key}_{other}") for other in counted]) for kind in counted]))).filter("at IS NOT NULL")
        # The payment itself is no other payment.
        others = {name: F.coalesce(F.col(name) - F.col(f"own_{kind}"), F.lit(0)).cast("long") for name, kind in zip(names, counted)}
        found = known_before(found, marks, key, names, by_day=F.col(key).isin(frequent[key])).withColumns(others).drop(key)
    counts = [f"{key}_{kind}" for key, counted in wanted.items() for kind in counted]
    return found.select("Transaction_ID", F.timestamp_micros("at").alias("Paid_At"), *counts, "Charged_Back")


def one_event_each(events: DataFrame) -> DataFrame:
    """Rows alike in event, payment and status as one, with their earliest times."""
    return events.groupBy("Event_ID", "Transaction_ID", "Status").agg(F.min("Event_Time").alias("Event_Time"), F.min("Received_At").alias("Received_At"))


def refused_payments(events: DataFrame, payments: DataFrame, v: DataFrame, days: int = BLOCK_DAYS) -> DataFrame:
    """Payments for luxury hotels that were attempted from an address with a chargeback in the ``days`` before, and the
    time of the latest one. ``events`` are all those received, each once."""
    luxury = v.filter((F.col("Hotel_Type") == "Luxury Hotel") & F.col("Transaction_ID").isNotNull()).select("Transaction_ID").distinct()
    addresses = payment_addresses(payments)
    blocks = events.filter(is_status("Status", "Chargeback")).join(addresses, "Transaction_ID").select("IP_Address", F.unix_micros("Received_At").alias("at")).withColumn("blocked", F.col("at"))
    attempts = events.groupBy("Transaction_ID").agg(F.unix_micros(F.min("Received_At")).alias("at")).join(luxury, "Transaction_ID").join(addresses, "Transaction_ID")
    found = known_before(attempts, blocks, "IP_Address", ["blocked"], F.max).filter(F.col("at") - F.col("blocked") < days * MICROS_PER_DAY)
    return found.select("Transaction_ID", "IP_Address", F.timestamp_micros("at").alias("Attempted_At"), F.timestamp_micros("blocked").alias("Blocked_At"))
