"""The analytical view: clean bookings joined to hotels and payments.

Hotels are a fixed dimension of a few dozen rows and are broadcast once their size has been
checked; payments are as large as bookings and are joined by a shuffle on Booking_ID. Rows
with a NULL or empty Booking_ID are spread over many shuffle partitions instead of all landing
on one. Totals don't need the pairs of bookings and payments at all: they read ``enrich_counted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.expressions import blank
from folio.sources.schemas import VIEW_COLUMNS

# Largest dimension, in rows, that is shipped to every executor rather than shuffled.
BROADCAST_ROW_LIMIT = 100_000
# Salts over which rows with a NULL or empty join key are spread.
BLANK_KEY_SPREAD = 64
# How many payments a row of the view stands for, where they are counted instead of listed.
PAYMENTS = "Payments"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is left to the planner,
    which then shuffles both sides (sort-merge join) or picks a broadcast from statistics.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_spread_nulls(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None,
                      how: str = "left") -> DataFrame:
    """``left`` joined to ``right`` on exact key equality (left, anti or semi join), without its key.

    The left rows whose key is NULL or empty are dealt over ``BLANK_KEY_SPREAD`` salts. NULL never
    matches. The empty key does, and many rows on both sides share it, so the right rows that
    have it go to every salt and each task makes a part of the pairs."""
    right_key = right_key or key
    lk, rk, salt_l, salt_r = "__key_l", "__key_r", "__salt_l", "__salt_r"
    salt = F.pmod(F.xxhash64(*left.columns), F.lit(BLANK_KEY_SPREAD)).cast("int")
    salts = F.when(F.col(rk) == F.lit(""), F.sequence(F.lit(0), F.lit(BLANK_KEY_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    l = left.withColumn(lk, F.col(key)).withColumn(salt_l, F.when(blank(key), salt).otherwise(F.lit(0)))
    r = right.withColumnRenamed(right_key, rk).filter(F.col(rk).isNotNull()).withColumn(salt_r, F.explode(salts))
    joined = l.join(r, (F.col(lk) == F.col(rk)) & (F.col(salt_l) == F.col(salt_r)), how)
    return joined.drop(lk, salt_l, salt_r, rk)


def hotel_columns(hotels: DataFrame) -> DataFrame:
    """The dimension as the view names it, checked for size and broadcast when small."""
    return broadcast_if_small(
        hotels.select(
            F.col("Hotel_ID").alias("__hotel"),
            "Municipality",
            F.col("Type").alias("Hotel_Type"),
            "Price_Range",
        )
    )


def payment_columns(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("Booking_ID").alias("__pay_booking"),
        "Transaction_ID",
        "Payment_Method",
        "Country",
        F.col("Status").alias("Transaction_Status"),
        "IP_Address",
    )


def join_payments(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings left-joined to their payments on exact Booking_ID."""
    return join_spread_nulls(bookings, payment_columns(payments), "Booking_ID", "__pay_booking")


def _with_hotels(bookings: DataFrame, hotels: DataFrame, hotel_join: str) -> DataFrame:
    b = bookings.withColumnRenamed("Total_Amount", "Expected_Revenue")
    return b.join(hotel_columns(hotels), F.col("Hotel_ID") == F.col("__hotel"), hotel_join).drop("__hotel", "Hotel_ID")


def enrich(bookings: DataFrame, hotels: DataFrame, payments: DataFrame, hotel_join: str = "left") -> DataFrame:
    """The analytical view over clean bookings, the hotel dimension and raw payments.

    Every matching pair gives a row: a hotel listed twice or a booking paid twice repeats
    the booking, and a booking with no match keeps NULLs. ``hotel_join='inner'`` gives the
    earlier form that loses bookings of unknown hotels. Columns that ``bookings`` lacks are
    missing from the view too.
    """
    v = join_payments(_with_hotels(bookings, hotels, hotel_join), payments)
    return v.select(*[c for c in VIEW_COLUMNS if c in v.columns])


def enrich_counted(bookings: DataFrame, hotels: DataFrame, payments: DataFrame, by: tuple[str, ...] = ("Transaction_Status",)) -> DataFrame:
    """The analytical view for totals: one row for each booking and kind of payment, with the number
    of ``Payments`` it stands for. Bookings and payments that share an ID many times over, as the
    empty one, add up to the same totals without making all their pairs."""
    counted = payment_columns(payments).groupBy("__pay_booking", *by).agg(F.count(F.lit(1)).alias(PAYMENTS))
    v = join_spread_nulls(_with_hotels(bookings, hotels, "left"), counted, "Booking_ID", "__pay_booking")
    return v.withColumn(PAYMENTS, F.coalesce(PAYMENTS, F.lit(1)))
