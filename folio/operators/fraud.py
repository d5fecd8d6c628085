"""Fraud and risk reports: chargeback review lists, IP blacklists and guest patterns.

The focus town and status are parameters; the defaults name the flagship luxury town of
the project's hotel chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.expressions import blank, round_ratio
from folio.operators.view import broadcast_if_small

REV = "Expected_Revenue"
STATUS = "Transaction_Status"
# The town of the flagship luxury hotel, screened daily, and the status under review.
FOCUS_PLACE = "Borgoluce"
FOCUS_STATUS = "Chargeback"
# Payment methods screened for high-value bookings, and the amount threshold.
ALERT_METHODS = ("PayPal", "Bank Transfer")
ALERT_ABOVE = 2000
# Strong authentication: hotel type, amount and stay limits.
STRONG_AUTH_TYPE = "Luxury Hotel"
STRONG_AUTH_AMOUNT = 2000
STRONG_AUTH_NIGHTS = 5
# Payer countries treated as high risk for luxury bookings.
HIGH_RISK_COUNTRIES = ("RU", "US")


def focus(v: DataFrame, place: str = FOCUS_PLACE, status: str = FOCUS_STATUS) -> DataFrame:
    return v.filter((F.col("Municipality") == F.lit(place)) & (F.col(STATUS) == F.lit(status)))


def guest_risk(v: DataFrame, place: str = FOCUS_PLACE, status: str = FOCUS_STATUS) -> DataFrame:
    """Chargeback bookings at the focus town, largest expected revenue first, NULL last."""
    return focus(v, place, status).select(
        "Customer_Name", "Country", "Booking_Date", "Nights", REV, "Payment_Method", "IP_Address"
    ).orderBy(F.desc_nulls_last(REV))


def blacklist(v: DataFrame, predicate: Column, key: str = "IP_Address") -> DataFrame:
    """Distinct key values of the rows matching ``predicate``."""
    return v.filter(predicate).select(key).distinct()


def ip_blacklist(v: DataFrame, place: str = FOCUS_PLACE, status: str = FOCUS_STATUS) -> DataFrame:
    return blacklist(v, (F.col("Municipality") == F.lit(place)) & (F.col(STATUS) == F.lit(status)))


def payments_from(payments: DataFrame, listed: DataFrame, key: str = "IP_Address") -> DataFrame:
    """The payments from listed addresses (NULL never matches).

    The list is broadcast when its size check passes; a larger list falls back to a
    shuffled semi join, which adaptive execution splits if one address is very common.
    """
    return payments.join(broadcast_if_small(listed.filter(F.col(key).isNotNull())), key, "left_semi")


def linked_activity(v: DataFrame, key: str = "IP_Address") -> DataFrame:
    """Every row of a view over listed payments, ordered by address and date."""
    return v.filter(F.col(key).isNotNull()).select(key, "Customer_Name", "Municipality", "Booking_Date", REV, STATUS).orderBy(
        F.asc(key), F.asc_nulls_first("Booking_Date")
    )


def is_high_value(place: str = FOCUS_PLACE, above: float = ALERT_ABOVE, methods: Sequence[str] = ALERT_METHODS) -> Column:
    """At the focus town, above the threshold and paid by a screened method."""
    return (F.col("Municipality") == F.lit(place)) & (F.col(REV) > F.lit(above)) & F.col("Payment_Method").isin(list(methods))


def needs_strong_auth(hotel_type: str = STRONG_AUTH_TYPE, amount: float = STRONG_AUTH_AMOUNT, nights: int = STRONG_AUTH_NIGHTS) -> Column:
    """Of the hotel type, and above the amount or longer than the stay limit."""
    return (F.col("Hotel_Type") == F.lit(hotel_type)) & ((F.col(REV) > F.lit(amount)) | (F.col("Nights") > F.lit(nights)))


def is_high_risk_origin(hotel_type: str = STRONG_AUTH_TYPE, countries: Sequence[str] = HIGH_RISK_COUNTRIES) -> Column:
    return (F.col("Hotel_Type") == F.lit(hotel_type)) & F.col("Country").isin(list(countries))


def high_value_alerts(v: DataFrame) -> DataFrame:
    """High-value bookings of any status."""
    return v.filter(is_high_value()).select("Booking_ID", "Customer_Name", REV)


def unit_revenue(v: DataFrame, place: str = FOCUS_PLACE, status: str = FOCUS_STATUS) -> DataFrame:
    """Expected revenue per night for each focus chargeback, to 2 places."""
    return focus(v, place, status).select(
        "Booking_ID", "Nights", REV, F.round(F.col(REV) / F.col("Nights"), 2).cast("decimal(12,2)").alias("Revenue_Per_Night")
    )


def risk_profile(v: DataFrame, by: Sequence[str] = ("Country", "Payment_Method"), place: str = FOCUS_PLACE,
                 status: str = FOCUS_STATUS) -> DataFrame:
    """Focus chargebacks per group: count, revenue and mean stay."""
    return focus(v, place, status).groupBy(*by).agg(
        F.count(F.lit(1)).alias("Chargebacks"),
        F.sum(REV).cast("decimal(20,2)").alias("Revenue"),
        F.avg("Nights").cast("double").alias("Avg_Nights"),
    )


def cadence(v: DataFrame, place: str = FOCUS_PLACE, status: str = FOCUS_STATUS, grain: str = "month") -> DataFrame:
    """Focus chargebacks per booking month (first day of the month), to tell a burst from a trend."""
    return focus(v, place, status).groupBy(F.trunc("Booking_Date", grain).alias("Month")).agg(
        F.count(F.lit(1)).alias("Chargebacks"), F.sum(REV).cast("decimal(20,2)").alias("Revenue")
    )


def identity_reuse(activity: DataFrame, key: str = "IP_Address") -> DataFrame:
    """Per listed address: bookings and distinct names, towns and statuses; flags reuse."""
    g = activity.groupBy(key).agg(
        F.count(F.lit(1)).alias("Bookings"),
        F.count_distinct("Customer_Name").alias("Distinct_Names"),
        F.count_distinct("Municipality").alias("Distinct_Municipalities"),
        F.count_distinct(STATUS).alias("Distinct_Statuses"),
    )
    return g.withColumn("Reused", (F.col("Distinct_Names") >= 2) & (F.col("Distinct_Municipalities") >= 2))


def step_up(v: DataFrame) -> DataFrame:
    """Bookings that should need strong authentication."""
    return v.filter(needs_strong_auth()).select("Booking_ID", "Customer_Name", "Municipality", "Nights", REV, "Payment_Method", STATUS)


def high_risk_origins(v: DataFrame) -> DataFrame:
    """Distinct addresses paying for bookings of the hotel type from the listed countries."""
    return (
        v.filter(is_high_risk_origin() & F.col("IP_Address").isNotNull())
        .groupBy("IP_Address")
        .agg(F.count(F.lit(1)).alias("Bookings"))
    )


def country_method_risk(v: DataFrame) -> DataFrame:
    """Failure and chargeback rates per payer country and payment method."""
    g = v.filter(F.col("Transaction_ID").isNotNull()).groupBy("Country", "Payment_Method").agg(
        F.count(F.lit(1)).alias("Payments"),
        F.count_if(F.col(STATUS) == F.lit("Failed")).cast("long").alias("Failed"),
        F.count_if(F.col(STATUS) == F.lit("Chargeback")).cast("long").alias("Chargebacks"),
    )
    return g.select(
        "Country", "Payment_Method", "Payments", "Failed", "Chargebacks",
        round_ratio(F.col("Failed"), F.col("Payments"), 2, 100).alias("Failure_Rate_Pct"),
        round_ratio(F.col("Chargebacks"), F.col("Payments"), 2, 100).alias("Chargeback_Rate_Pct"),
    )


def guest_history(v: DataFrame) -> DataFrame:
    """Per clean guest name: bookings, towns, confirmed spend, chargebacks, first and last date."""
    return v.filter(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name").agg(
        F.count_distinct("Booking_ID").alias("Bookings"),
        F.count_distinct("Municipality").alias("Towns"),
        F.coalesce(F.sum(F.when(F.col(STATUS) == F.lit("Success"), F.col(REV))), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)").alias("Spend"),
        F.count_if(F.col(STATUS) == F.lit("Chargeback")).cast("long").alias("Chargebacks"),
        F.min("Booking_Date").alias("First_Booking"),
        F.max("Booking_Date").alias("Last_Booking"),
    )


def top_shared_ips(payments: DataFrame, bookings: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses used by the most distinct bookings, with chargebacks and guest names.

    Ranking uses Spark's distributed top-k; names are looked up only for the k winners,
    whose list is broadcast.
    """
    p = payments.filter(~blank("IP_Address") & ~blank("Booking_ID"))
    per_ip = p.groupBy("IP_Address").agg(
        F.count_distinct("Booking_ID").alias("Bookings"),
        F.count_if(F.col("Status") == F.lit("Chargeback")).cast("long").alias("Chargebacks"),
    )
    top = per_ip.orderBy(F.desc("Bookings"), F.asc("IP_Address")).limit(k)
    pairs = p.join(F.broadcast(top.select("IP_Address")), "IP_Address", "left_semi").select("IP_Address", "Booking_ID").distinct()
    names = (
        pairs.join(bookings.filter(F.col("Customer_Name").isNotNull()).select("Booking_ID", "Customer_Name").distinct(), "Booking_ID")
        .groupBy("IP_Address")
        .agg(F.count_distinct("Customer_Name").alias("Names"))
    )
    ranked = top.join(names, "IP_Address", "left").withColumn("Names", F.coalesce(F.col("Names"), F.lit(0)))
    w = Window.orderBy(F.desc("Bookings"), F.asc("IP_Address"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("Rank"), "IP_Address", "Bookings", "Chargebacks", F.col("Names").cast("long")
    )


def approx_guests(v: DataFrame, by: str = "Municipality", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct guest names per town (HyperLogLog++), with the exact row count."""
    return v.groupBy(by).agg(
        F.approx_count_distinct("Customer_Name", rsd).cast("long").alias("Guests"),
        F.count(F.lit(1)).alias("Bookings"),
    )


def amount_quantiles(v: DataFrame, by: Sequence[str] = ("Municipality", "Hotel_Type"),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booking value per group."""
    q = F.percentile_approx(F.col(REV), [0.5, 0.9, 0.99], accuracy)
    g = v.filter(F.col(REV).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("Amounts"), q.alias("__q"))
    return g.select(
        *by, "Amounts",
        F.col("__q")[0].cast("double").alias("P50"),
        F.col("__q")[1].cast("double").alias("P90"),
        F.col("__q")[2].cast("double").alias("P99"),
    )
