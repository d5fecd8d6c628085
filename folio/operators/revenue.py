"""Revenue reports over the analytical view and the clean bookings.

Payments carry no amount: all revenue is the booking's expected revenue, classified by the
payment status. Every report is a single aggregation (partial on the map side, final after
one shuffle on its group keys); money stays exact decimal until the last projection. The reports
take the view with counted payments, as ``enrich_counted`` makes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.expressions import round_ratio
from folio.operators.view import PAYMENTS, broadcast_if_small, join_spread_nulls

REV = "Expected_Revenue"
STATUS = "Transaction_Status"


def zero() -> Column:
    return F.lit(0).cast("decimal(10,2)")


def status_is(value: str) -> Column:
    return F.col(STATUS) == F.lit(value)


def rows(cond: Column | None = None) -> Column:
    """Matching rows of the view, counting each for the payments it stands for."""
    n = F.col(PAYMENTS)
    return F.coalesce(F.sum(n if cond is None else F.when(cond, n)), F.lit(0)).cast("long")


def total() -> Column:
    """Revenue of all rows; NULL when no row has an amount."""
    return F.sum(F.col(REV) * F.col(PAYMENTS)).cast("decimal(20,2)")


def revenue_where(cond: Column) -> Column:
    """Revenue of matching rows; the others add 0."""
    return F.sum(F.when(cond, F.col(REV) * F.col(PAYMENTS)).otherwise(zero())).cast("decimal(20,2)")


def _buckets() -> list[Column]:
    return [
        revenue_where(status_is("Success")).alias("Revenue_Confirmed"),
        revenue_where(status_is("Failed")).alias("Revenue_Lost"),
        revenue_where(status_is("Chargeback")).alias("Revenue_At_Risk"),
        revenue_where(F.col(STATUS).isNull()).alias("Revenue_Unpaid"),
    ]


def revenue_buckets(v: DataFrame) -> DataFrame:
    """Confirmed, lost, at-risk and unpaid revenue in one unrounded row."""
    return v.agg(*_buckets())


def reconcile(v: DataFrame, bookings: DataFrame) -> DataFrame:
    """The view's buckets added up against the clean bookings total, both to 2 places.

    The bookings total is a scalar subquery, computed once and inlined.
    """
    b = revenue_buckets(v)
    total = bookings.agg(F.round(F.sum("Total_Amount"), 2).cast("decimal(20,2)")).scalar()
    added = F.col("Revenue_Confirmed") + F.col("Revenue_Lost") + F.col("Revenue_At_Risk") + F.col("Revenue_Unpaid")
    return b.select(F.round(added, 2).cast("decimal(20,2)").alias("View_Revenue_Totals"), total.alias("Bookings_Clean_Totals"))


def segment_risk(v: DataFrame, by: tuple[str, ...] = ("Municipality", "Hotel_Type")) -> DataFrame:
    """Per group: counts and revenue by outcome and the share of revenue failed or charged
    back out of all the group's revenue, highest share first, NULL last."""
    g = v.groupBy(*by).agg(
        rows(status_is("Success")).alias("Total_Bookings_Success"),
        revenue_where(status_is("Success")).alias("Revenue_Confirmed"),
        rows(status_is("Failed")).alias("Total_Bookings_Failed"),
        revenue_where(status_is("Failed")).alias("Revenue_Lost"),
        rows(status_is("Chargeback")).alias("Total_Bookings_Chargeback"),
        revenue_where(status_is("Chargeback")).alias("Revenue_At_Risk"),
        total().alias("__total"),
    )
    rate = round_ratio(F.col("Revenue_Lost") + F.col("Revenue_At_Risk"), F.col("__total"), 2, factor=100)
    return g.withColumn("Risk_Rate_Percentage", rate).drop("__total").orderBy(F.desc_nulls_last("Risk_Rate_Percentage"))


def order_value(v: DataFrame, by: str = STATUS) -> DataFrame:
    """Per group: all rows, mean of the non-NULL amounts and their total, both to 1 place."""
    return v.groupBy(by).agg(
        rows().alias("Total_Bookings"),
        round_ratio(total(), rows(F.col(REV).isNotNull()), 1).alias("AOV"),
        F.round(total(), 1).cast("double").alias("Total_Expected_Revenue"),
    )


def funnel(v: DataFrame, net: str = "subtract_chargebacks") -> DataFrame:
    """Gross bookings, authorised payments and net revenue as three rows of one aggregate.

    Net volume rounds each side to 1 place before subtracting. ``net='success_only'``
    reports the authorised step again as the net step.
    """
    s, c = status_is("Success"), status_is("Chargeback")
    a = v.agg(
        rows().alias("n"),
        total().alias("vol"),
        rows(s).alias("ns"),
        F.round(F.sum(F.when(s, F.col(REV) * F.col(PAYMENTS))).cast("decimal(20,2)"), 1).alias("vs"),
        rows(c).alias("nc"),
        F.round(F.sum(F.when(c, F.col(REV) * F.col(PAYMENTS))).cast("decimal(20,2)"), 1).alias("vc"),
    )
    if net == "success_only":
        net_n, net_v = F.col("ns"), F.col("vs")
    else:
        net_n, net_v = F.col("ns") - F.col("nc"), F.col("vs") - F.col("vc")

    def step(name: str, n: Column, vol: Column) -> Column:
        return F.struct(F.lit(name).alias("Step"), n.cast("long").alias("Total_Transactions"), vol.cast("double").alias("Volume_EUR"))

    return a.select(
        F.inline(
            F.array(
                step("1. Gross Bookings", F.col("n"), F.col("vol")),
                step("2. Authorized Payments", F.col("ns"), F.col("vs")),
                step("3. Net Revenue", net_n, net_v),
            )
        )
    )


def join_loss(bookings: DataFrame, hotels: DataFrame, payments: DataFrame) -> DataFrame:
    """Per hotel code that matches no hotel: the view rows and revenue an inner join drops."""
    lost = bookings.join(broadcast_if_small(hotels.select("Hotel_ID").distinct()), "Hotel_ID", "left_anti")
    counted = join_spread_nulls(lost.select("Booking_ID", "Hotel_ID", "Total_Amount"), payments_per_booking(payments), "Booking_ID", "__ref")
    n = F.coalesce("__payments", F.lit(1))
    return counted.groupBy("Hotel_ID").agg(
        F.sum(n).alias("Lost_Rows"),
        F.sum(F.col("Total_Amount") * n).cast("decimal(20,2)").alias("Lost_Revenue"),
    )


def outcome_rates(v: DataFrame, by: str = "Municipality") -> DataFrame:
    """Per group and overall: success rate and failed-or-chargeback share by count and value.

    A rollup gives the groups and the total in one pass; ``grouping`` tells the total row
    from the group whose key is NULL.
    """
    risky = status_is("Failed") | status_is("Chargeback")
    g = v.rollup(by).agg(
        F.grouping(by).alias("__g"),
        rows().alias("Rows"),
        rows(status_is("Success")).alias("__s"),
        rows(risky).alias("__r"),
        revenue_where(risky).alias("__rv"),
        total().alias("__tv"),
    )
    return g.select(
        F.col(by),
        (F.col("__g") == 1).alias("Is_Total"),
        F.col("Rows").cast("long"),
        round_ratio(F.col("__s"), F.col("Rows"), 2, 100).alias("Success_Rate_Pct"),
        round_ratio(F.col("__r"), F.col("Rows"), 2, 100).alias("Risk_Count_Pct"),
        round_ratio(F.col("__rv"), F.col("__tv"), 2, 100).alias("Risk_Value_Pct"),
    )


def order_value_lift(v: DataFrame, baseline: str = "Success") -> DataFrame:
    """Each status's average order value against the baseline status's, as a lift in %.

    The baseline is found among the few rows that are left after grouping; the lift is computed
    exactly as 100 * (sum_g * n_b - sum_b * n_g) / (n_g * sum_b) and rounded once.
    """
    g = v.groupBy(STATUS).agg(total().alias("__s"), rows(F.col(REV).isNotNull()).alias("__n"))
    everywhere = Window.partitionBy(F.lit(0))
    g = g.withColumns({
        "__sb": F.max(F.when(status_is(baseline), F.col("__s"))).over(everywhere),
        "__nb": F.coalesce(F.max(F.when(status_is(baseline), F.col("__n"))).over(everywhere), F.lit(0)),
    })
    lift = round_ratio(F.col("__s") * F.col("__nb") - F.col("__sb") * F.col("__n"), F.col("__n") * F.col("__sb"), 1, 100)
    return g.select(
        STATUS,
        round_ratio(F.col("__s"), F.col("__n"), 1).alias("AOV"),
        round_ratio(F.col("__sb"), F.col("__nb"), 1).alias("Baseline_AOV"),
        F.when(F.col("__s").isNotNull() & F.col("__sb").isNotNull(), lift).alias("Lift_Pct"),
    )


def revenue_rollup(v: DataFrame) -> DataFrame:
    """Revenue by outcome per (hotel type, town), per type and in total, with a Level."""
    g = v.rollup("Hotel_Type", "Municipality").agg(
        F.grouping_id("Hotel_Type", "Municipality").alias("__gid"),
        rows().alias("Rows"),
        *[c for c in _buckets()[:3]],
        total().alias("Revenue_Total"),
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return g.select(
        level.alias("Level"), "Hotel_Type", "Municipality", F.col("Rows").cast("long"),
        "Revenue_Confirmed", "Revenue_Lost", "Revenue_At_Risk", "Revenue_Total",
    )


def monthly_confirmed(v: DataFrame, by: str = "Municipality") -> DataFrame:
    """Confirmed revenue per group and booking month, with a running total per group.

    The running total is a window over the aggregated months of one group, so each window
    partition holds one row per month, never the bookings themselves.
    """
    m = (
        v.filter(F.col("Booking_Date").isNotNull())
        .groupBy(by, F.trunc("Booking_Date", "month").alias("Month"))
        .agg(rows().alias("Bookings"), F.coalesce(revenue_where(status_is("Success")), F.lit(0)).cast("decimal(20,2)").alias("Revenue_Confirmed"))
    )
    w = Window.partitionBy(by).orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("Running_Confirmed", F.sum("Revenue_Confirmed").over(w).cast("decimal(30,2)"))


def daily_volume(bookings: DataFrame, days: int = 7) -> DataFrame:
    """Bookings and revenue per day with a moving sum over the last ``days`` days.

    Each day's total is sent to the ``days`` days whose window contains it and summed there:
    a distributed aggregation instead of one global ordered window.
    """
    d = (
        bookings.filter(F.col("Booking_Date").isNotNull())
        .groupBy(F.col("Booking_Date").alias("Day"))
        .agg(F.count(F.lit(1)).alias("Bookings"), F.sum("Total_Amount").cast("decimal(20,2)").alias("Revenue"))
    )
    spread = d.select(F.explode(F.sequence(F.col("Day"), F.date_add(F.col("Day"), days - 1))).alias("Day"), F.col("Revenue"))
    moving = spread.groupBy("Day").agg(F.sum("Revenue").cast("decimal(20,2)").alias("Revenue_7d"))
    return d.join(moving, "Day", "left").select("Day", "Bookings", "Revenue", "Revenue_7d")


def room_nights(bookings: DataFrame) -> DataFrame:
    """Room-nights, bookings and mean stay per hotel code and booking month."""
    return (
        bookings.filter(F.col("Booking_Date").isNotNull())
        .groupBy("Hotel_ID", F.trunc("Booking_Date", "month").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("Bookings"),
            F.sum("Nights").cast("long").alias("Room_Nights"),
            F.avg("Nights").cast("double").alias("Avg_Nights"),
        )
    )


def payments_per_booking(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("Booking_ID").isNotNull()).groupBy(F.col("Booking_ID").alias("__ref")).agg(
        F.count(F.lit(1)).alias("__payments")
    )


def payment_coverage(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per hotel code: bookings with no payment, exactly one, and several.

    Payments are counted per booking reference first (one row per reference), so the join
    back to bookings cannot fan out.
    """
    b = join_spread_nulls(bookings.select("Booking_ID", "Hotel_ID", "Total_Amount"), payments_per_booking(payments), "Booking_ID", "__ref")
    n = F.coalesce(F.col("__payments"), F.lit(0))
    return b.groupBy("Hotel_ID").agg(
        F.count(F.lit(1)).alias("Bookings"),
        F.count_if(n == 0).cast("long").alias("Unpaid"),
        F.count_if(n == 1).cast("long").alias("Single"),
        F.count_if(n >= 2).cast("long").alias("Multiple"),
        F.coalesce(F.sum(F.when(n == 0, F.col("Total_Amount"))), zero()).cast("decimal(20,2)").alias("Unpaid_Revenue"),
    )


def unpaid(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean bookings with no payment row; a NULL Booking_ID is always unpaid."""
    refs = payments.select(F.col("Booking_ID").alias("__ref")).filter(F.col("__ref").isNotNull())
    return join_spread_nulls(bookings, refs, "Booking_ID", "__ref", "left_anti").select(
        "Booking_ID", "Hotel_ID", "Booking_Date", "Total_Amount"
    )
