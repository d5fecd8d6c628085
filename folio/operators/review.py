"""Reviews of prices, payers, payment timing and fraud rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.expressions import MICROS_PER_HOUR, ascii_lower, blank, utc_date
from folio.operators import fraud
from folio.operators.cleaning import clean_names
from folio.operators.feed import canonical_status, current_status, first_received, is_status, merge_status, payment_addresses
from folio.operators.revenue import REV, STATUS, revenue_where, rows, status_is, total
from folio.operators.synthetic import NIGHTLY_RATES
from folio.operators.view import PAYMENTS, broadcast_if_small, enrich_counted, join_spread_nulls

# How far an amount per night may lie from the nightly rate, in percent of it.
BAND_PCT = (85, 115)
# Outcomes of a booking with several payments: the first that any payment has counts.
OUTCOMES = ("Chargeback", "Success", "Refunded", "Pending", "Failed")


def outside_price_band(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings whose amount per night lies in none of the bands of their hotel's price ranges.

    A hotel that is listed with several ranges has several bands. Bookings of hotels without a
    band, and those without nights or amount, are not checked."""
    ranges = hotels.filter(F.col("Price_Range").isin(list(NIGHTLY_RATES))).groupBy(F.col("Hotel_ID").alias("__hotel")).agg(
        F.sort_array(F.collect_set("Price_Range")).alias("Price_Ranges"))
    low, high = BAND_PCT
    cents, nights = F.col("Total_Amount") * 100, F.col("Nights").cast("long")
    in_band = F.lit(False)
    for name, rate in NIGHTLY_RATES.items():
        in_band |= F.array_contains("Price_Ranges", name) & cents.between(nights * (rate * low), nights * (rate * high))
    return bookings.join(broadcast_if_small(ranges), F.col("Hotel_ID") == F.col("__hotel")).filter(~in_band).select(
        "Booking_ID", "Hotel_ID", "Nights", "Total_Amount",
        F.round(F.col("Total_Amount") / F.col("Nights"), 2).cast("decimal(12,2)").alias("Amount_Per_Night"), "Price_Ranges")


def payer_mix(v: DataFrame) -> DataFrame:
    """Each town's shares of bookings and revenue by payer country against those of all towns.

    The shares come from windows over the grouped rows, one for each town and country."""
    g = v.filter(F.col("Country").isNotNull()).groupBy("Municipality", "Country").agg(
        rows().alias("Bookings"), F.coalesce(total(), F.lit(0)).cast("decimal(20,2)").alias("Revenue"))
    town, country, everywhere = (Window.partitionBy(c) for c in ("Municipality", "Country", F.lit(0)))

    def shares(value: str, name: str) -> dict[str, Column]:
        amount = F.col(value).cast("double")
        summed = lambda window: F.sum(value).over(window).cast("double")
        share, overall = F.try_divide(amount, summed(town)), F.try_divide(summed(country), summed(everywhere))
        return {f"{name}_Share": share, f"Overall_{name}_Share": overall, f"{name}_Shift": F.try_divide(share, overall)}

    return g.withColumns(shares("Bookings", "Booking") | shares("Revenue", "Revenue")).select(
        "Municipality", "Country", "Bookings", "Booking_Share", "Overall_Booking_Share", "Booking_Shift",
        "Revenue", "Revenue_Share", "Overall_Revenue_Share", "Revenue_Shift")


def name_changes(raw: DataFrame) -> DataFrame:
    """Per cleaning step of guest names: names before it, names it changed and names it removed."""
    steps = {"strip_honorifics": "Name_Stripped", "proper_case_names": "Name_Proper",
             "normalize_suffixes": "Name_Suffixed", "fix_surnames": "Name_Clean"}
    befores = ["Customer_Name", *steps.values()]
    counts, results = [], []
    for number, (step, after) in enumerate(steps.items(), 1):
        before = F.col(befores[number - 1])
        counts += [F.count(before).alias(f"n{number}"), F.count_if(before != F.col(after)).alias(f"c{number}"),
                   F.count_if(before.isNotNull() & F.col(after).isNull()).alias(f"r{number}")]
        results.append(F.struct(F.lit(number).alias("Step_No"), F.lit(step).alias("Step"), F.col(f"n{number}").alias("Names"),
                                F.col(f"c{number}").alias("Changed"), F.col(f"r{number}").alias("Removed")))
    return clean_names(raw).agg(*counts).select(F.inline(F.array(*results)))


def blacklist_hits(events: DataFrame, payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking day, the bookings paid from an address that an earlier day had put on the
    chargeback blacklist, and the number of those addresses."""
    listed = (
        first_received(events).filter(is_status("Status", "Chargeback")).join(payment_addresses(payments), "Transaction_ID")
        .groupBy("IP_Address").agg(utc_date(F.min("Received_At")).alias("Listed"))
    )
    paid = payments.filter(~blank("Booking_ID")).select("Booking_ID", F.trim("IP_Address").alias("IP_Address")).distinct()
    days = bookings.filter(F.col("Booking_Date").isNotNull()).select("Booking_ID", "Booking_Date").distinct()
    hits = paid.join(listed, "IP_Address").join(days, "Booking_ID").filter(F.col("Listed") < F.col("Booking_Date"))
    return hits.groupBy(F.col("Booking_Date").alias("Day")).agg(
        F.count_distinct("Booking_ID").alias("Hits"), F.count_distinct("IP_Address").alias("Addresses"))


def rule_backtest(v: DataFrame) -> DataFrame:
    """What each fraud rule would have caught, missed and disturbed among past bookings."""
    rules = {
        "strong_auth": fraud.needs_strong_auth(),
        "high_value": fraud.is_high_value(),
        "high_risk_origin": fraud.is_high_risk_origin(),
    }
    rules = {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    rules["any"] = rules["strong_auth"] | rules["high_value"] | rules["high_risk_origin"]
    charged_back, good = status_is("Chargeback"), status_is("Success")
    counts, results = [], []
    for name, flag in rules.items():
        found = {
            "Flagged": rows(flag), "Caught": rows(flag & charged_back), "Missed": rows(~flag & charged_back), "Disturbed": rows(flag & good),
            "Revenue_Caught": revenue_where(flag & charged_back), "Revenue_Disturbed": revenue_where(flag & good),
        }
        counts += [value.alias(f"{name}_{column}") for column, value in found.items()]
        value = lambda column, name=name: F.col(f"{name}_{column}")
        results.append(F.struct(
            F.lit(name).alias("Rule"), *(value(c).alias(c) for c in list(found)[:4]),
            *(F.coalesce(value(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in list(found)[4:]),
            F.try_divide(value("Caught") * 100, value("Flagged")).alias("Precision_Pct"),
            F.try_divide(value("Caught") * 100, value("Caught") + value("Missed")).alias("Recall_Pct")))
    return v.agg(*counts).select(F.inline(F.array(*results)))


def lead_times(bookings: DataFrame, hotels: DataFrame, payments: DataFrame, reservations: DataFrame) -> DataFrame:
    """Days from booking to stay per town and payment status. The latest change of a reservation
    counts; stays entered after they began are counted apart."""
    latest = reservations.groupBy(F.col("Booking_ID").alias("__ref")).agg(F.max(F.struct("Changed_At", "Check_In", "Created_At")).alias("r"))
    leads = latest.select("__ref", F.date_diff("r.Check_In", utc_date("r.Created_At")).alias("lead")).filter("lead IS NOT NULL")
    stays = bookings.filter(~blank("Booking_ID")).join(leads, F.col("Booking_ID") == F.col("__ref")).drop("__ref")
    ahead = F.when(F.col("lead") >= 0, F.col("lead"))
    return enrich_counted(stays, hotels, payments).groupBy("Municipality", STATUS).agg(
        rows(F.col("lead") >= 0).alias("Bookings"),
        rows(F.col("lead") < 0).alias("Backdated"),
        F.try_divide(F.sum(ahead * F.col(PAYMENTS)), F.sum(F.when(ahead.isNotNull(), F.col(PAYMENTS)))).alias("Avg_Lead_Days"),
        F.percentile(ahead, 0.5, F.col(PAYMENTS)).alias("Median_Lead_Days"),
    )


def payment_velocity(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Per payer address, the hour with the most payments, and how many of those failed.

    An hour that starts at a payment ends within the next clock hour. So each payment goes to its own
    clock hour and, as a follower only, to the one before, and no task needs all of an address's payments."""
    times = current_status(events).select("Transaction_ID", F.unix_micros("First_Event_Time").alias("at"), (F.col("Status") == "Failed").cast("int").alias("failed"))
    paid = payment_addresses(payments).join(times, "Transaction_ID")
    hour = F.floor(F.col("at") / MICROS_PER_HOUR)
    dealt = paid.select("IP_Address", "at", "failed", F.explode(F.array(hour, hour - 1)).alias("hour"), hour.alias("own"))
    following = Window.partitionBy("IP_Address", "hour").orderBy("at").rangeBetween(0, MICROS_PER_HOUR - 1)
    hours = dealt.withColumns({"n": F.count(F.lit(1)).over(following), "bad": F.sum("failed").over(following)}).filter("hour = own")
    best = hours.groupBy("IP_Address").agg(F.count(F.lit(1)).alias("Payments"), F.max(F.struct("n", (-F.col("at")).alias("before"), "bad")).alias("peak"))
    return best.select("IP_Address", "Payments", F.col("peak.n").alias("Peak_Payments"),
                       F.timestamp_micros(-F.col("peak.before")).alias("Peak_Start"), F.col("peak.bad").alias("Peak_Failed"))


def repair_orphans(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments whose booking doesn't exist, with the one booking whose ID differs only in outer
    spaces, letter case or '-' for '_'. With several such bookings none is chosen."""
    meant = F.nullif(F.translate(ascii_lower(F.trim("Booking_ID")), "-", "_"), F.lit(""))
    refs = payments.filter(~blank("Booking_ID")).select("Transaction_ID", "Booking_ID", "Status")
    orphans = join_spread_nulls(refs, bookings.select("Booking_ID"), "Booking_ID", how="left_anti").withColumn("meant", meant)
    spellings = bookings.select("Booking_ID").distinct().groupBy(meant.alias("__meant")).agg(
        F.count("Booking_ID").alias("n"), F.min("Booking_ID").alias("only"))
    return join_spread_nulls(orphans, spellings, "meant", "__meant").select(
        "Transaction_ID", "Booking_ID", "Status", F.coalesce("n", F.lit(0)).alias("Candidates"),
        F.when(F.col("n") == 1, F.col("only")).alias("Repaired_Booking_ID"))


def settle(bookings: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """Each booking with the number of its payments and the outcome that they come to, by the
    payment feed where it knows them. ``bookings`` has one row for each Booking_ID."""
    status = canonical_status("Status")
    rank = F.coalesce(*(F.when(status == F.lit(s), F.lit(i)) for i, s in enumerate(OUTCOMES)), F.lit(len(OUTCOMES)))
    paid = merge_status(payments, events).filter(~blank("Booking_ID")).groupBy(F.col("Booking_ID").alias("__ref")).agg(
        F.count_distinct("Transaction_ID").alias("Payments"), F.min(rank).alias("rank"))
    outcome = F.element_at(F.array(*(F.lit(s) for s in (*OUTCOMES, "Unknown"))), F.col("rank") + 1)
    return bookings.join(paid, F.col("Booking_ID") == F.col("__ref"), "left").select(
        "Booking_ID", "Hotel_ID", "Booking_Date", "Total_Amount", F.coalesce("Payments", F.lit(0)).alias("Payments"),
        F.when(F.col("__ref").isNull(), F.lit("Unpaid")).otherwise(outcome).alias("Outcome"))
