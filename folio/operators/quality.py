"""Data-quality audits: they return offending rows or counts and never change a table.

Checks that look at one row at a time are filters over a single scan. Checks that compare
rows (duplicates, orphans) aggregate first, so a key held by a large share of the rows is
combined map-side instead of being sent whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.expressions import ascii_lower, at_least, blank, id_is_valid, iso_date
from folio.operators.cleaning import UNKNOWN_HOTEL, clean_names
from folio.operators.view import join_spread_nulls
from folio.sources.schemas import BOOKING_COLUMNS, PAYMENT_COLUMNS

# The last booking date the project accepts, compared as text.
MAX_BOOKING_DATE = "2026-02-28"
# Rows of one key that a single explode may produce; larger groups are cut into pieces.
SURPLUS_CHUNK = 100_000


# ----- row predicates -------------------------------------------------------------------

def invalid_id(c: str | Column, prefix: str, width: int) -> Column:
    """Blank, or not the prefix (ASCII case ignored) followed by exactly ``width`` characters."""
    return blank(c) | ~id_is_valid(c, prefix, width)


def malformed_date(c: str | Column, max_date: str = MAX_BOOKING_DATE) -> Column:
    """Blank, not ten characters, no '-' at positions 5 and 8, or after the cutoff as text."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        blank(c)
        | (F.length(c) != F.lit(10))
        | (F.substring(c, 5, 1) != F.lit("-"))
        | (F.substring(c, 8, 1) != F.lit("-"))
        | (c > F.lit(max_date))
    )


def unreadable_date(c: str | Column) -> Column:
    """No calendar date can be read from the untrimmed text."""
    return iso_date(c).isNull()


def invalid_number(c: str | Column, minimum: float = 1, reject_comma: bool = False) -> Column:
    """Blank, or reads as a number below the minimum; with ``reject_comma``, any comma too."""
    c = F.col(c) if isinstance(c, str) else c
    cond = blank(c) | F.coalesce(~at_least(c, minimum), F.lit(False))
    if reject_comma:
        cond = cond | F.contains(c, F.lit(","))
    return cond


def invalid_ip(c: str | Column) -> Column:
    """Blank or containing a comma; octets and address families are not checked."""
    c = F.col(c) if isinstance(c, str) else c
    return blank(c) | F.contains(c, F.lit(","))


# ----- row audits -----------------------------------------------------------------------

def invalid_ids(df: DataFrame, column: str, prefix: str, width: int) -> DataFrame:
    return df.filter(invalid_id(column, prefix, width))


def malformed_dates(df: DataFrame, column: str = "Booking_Date", max_date: str = MAX_BOOKING_DATE) -> DataFrame:
    return df.filter(malformed_date(column, max_date))


def unparseable_dates(df: DataFrame, column: str = "Booking_Date") -> DataFrame:
    """Raw dates with no readable calendar date, with the (NULL) year, month and day parts."""
    d = iso_date(F.col(column))
    return df.select(
        F.col(column).alias("Booking_Date"),
        F.date_format(d, "yyyy").alias("Year"),
        F.date_format(d, "MM").alias("Month"),
        F.date_format(d, "dd").alias("Day"),
    ).filter(F.col("Year").isNull())


def invalid_numbers(df: DataFrame, column: str, minimum: float = 1, reject_comma: bool = False) -> DataFrame:
    return df.filter(invalid_number(column, minimum, reject_comma))


def invalid_ips(df: DataFrame, column: str = "IP_Address") -> DataFrame:
    return df.filter(invalid_ip(column))


def multi_token_names(raw: DataFrame) -> DataFrame:
    """Rows whose rebuilt name still has two or more spaces (before suffix handling)."""
    named = clean_names(raw)
    name = F.col("Name_Proper")
    spaces = F.length(name) - F.length(F.replace(name, F.lit(" "), F.lit("")))
    return named.filter(spaces >= 2).select("Booking_ID", "Customer_Name", "Name_Proper")


def surname_candidates(raw: DataFrame) -> DataFrame:
    """Suffix-normalised names with a later token starting with O or o, repeats kept."""
    named = clean_names(raw)
    return named.filter(F.contains(ascii_lower(F.col("Name_Suffixed")), F.lit(" o"))).select("Name_Suffixed")


# ----- duplicates -----------------------------------------------------------------------

def surplus_rows(df: DataFrame, key: str, chunk: int = SURPLUS_CHUNK) -> DataFrame:
    """For each key on k > 1 rows, the k - 1 surplus row numbers 2..k.

    Counting is a partial aggregation, so a key held by a third of the rows costs one row
    per map task. The numbers are then produced in pieces of at most ``chunk`` rows, and
    the pieces are spread over the cluster before they are expanded.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__k")).filter(F.col("__k") > 1)
    pieces = counts.select(
        key,
        "__k",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__k") - 2) / F.lit(chunk)).cast("long"))).alias("__piece"),
    ).repartition(parts, key, "__piece")
    start = F.lit(2) + F.col("__piece") * F.lit(chunk)
    stop = F.least(F.col("__k"), start + F.lit(chunk - 1))
    numbers = pieces.select(key, F.explode(F.sequence(start, stop)).alias("__n"))
    return numbers.select(key, F.col("__n").cast("int").alias("row_number"))


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Surplus rows of repeated keys as (key, row_number) with numbers 2..k.

    The project numbers a key's rows newest first and reports all but the first; since only
    the key and the number are reported, the numbering order cannot change the result and
    no sort within a key is needed.
    """
    return surplus_rows(df, key)


# ----- counts ---------------------------------------------------------------------------

def count_where(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    return df.agg(F.count_if(predicate).cast("long").alias(name))


def unknown_hotel_count(raw: DataFrame, sentinel: str = "H_UNK") -> DataFrame:
    """Sentinel rows before cleaning and label rows after it, from one scan."""
    label = UNKNOWN_HOTEL[sentinel]
    clean = F.when(F.col("Hotel_ID") == F.lit(sentinel), F.lit(label)).otherwise(F.col("Hotel_ID"))
    return raw.agg(
        F.count_if(F.col("Hotel_ID") == F.lit(sentinel)).cast("long").alias("Raw_Unknown"),
        F.count_if(clean == F.lit(label)).cast("long").alias("Clean_Unknown"),
    )


def missing_name_count(raw: DataFrame, column: str = "Customer_Name") -> DataFrame:
    return count_where(raw, blank(column), "Missing_Names")


def orphan_count(children: DataFrame, parents: DataFrame, key: str = "Booking_ID") -> DataFrame:
    """Children whose key is NOT IN the parents' keys, with SQL's NULL rules.

    Any NULL parent key makes the count 0; a NULL child key counts only when there are no
    parents. Instead of a null-aware anti join (which broadcasts the parents) this uses a
    plain anti join and a one-row summary of the parents, both computed in one aggregate.
    """
    unmatched = join_spread_nulls(children.select(key), parents.select(key), key, how="left_anti")
    tagged = unmatched.select(F.lit(False).alias("p"), F.col(key).isNull().alias("n")).unionByName(
        parents.select(F.lit(True).alias("p"), F.col(key).isNull().alias("n"))
    )
    s = tagged.agg(
        F.count_if(F.col("p")).alias("parents"),
        F.count_if(F.col("p") & F.col("n")).alias("parent_nulls"),
        F.count_if(~F.col("p") & ~F.col("n")).alias("orphans"),
        F.count_if(~F.col("p") & F.col("n")).alias("null_children"),
    )
    result = (
        F.when(F.col("parent_nulls") > 0, F.lit(0))
        .when(F.col("parents") == 0, F.col("orphans") + F.col("null_children"))
        .otherwise(F.col("orphans"))
    )
    return s.select(result.cast("long").alias("Orphan_Count"))


def distinct_values(bookings: DataFrame, payments: DataFrame,
                    booking_cols: Sequence[str] = ("Hotel_ID", "Customer_Name"),
                    payment_cols: Sequence[str] = ("Payment_Method", "Country", "Status")) -> DataFrame:
    """Distinct (Column_Name, Value) pairs of categorical columns, NULL included once."""
    def pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return df.select(*cols).unpivot([], list(cols), "Column_Name", "Value")

    return pairs(bookings, booking_cols).unionByName(pairs(payments, payment_cols)).distinct()


def column_profile(raw: DataFrame, columns: Sequence[str] = BOOKING_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, empties, space-padded values, distinct values, longest value.

    Values are first counted per (column, value), a partial aggregation that keeps a common
    value to one row per task; the profile is then a second small aggregation.
    """
    long = raw.select(*columns).unpivot([], list(columns), "Column_Name", "Value")
    per_value = long.groupBy("Column_Name", "Value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("Value")
    return per_value.groupBy("Column_Name").agg(
        F.sum("n").cast("long").alias("Rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("Nulls"),
        F.sum(F.when(v == F.lit(""), F.col("n")).otherwise(0)).cast("long").alias("Empties"),
        F.sum(F.when(v != F.trim(v), F.col("n")).otherwise(0)).cast("long").alias("Padded"),
        F.count(v).cast("long").alias("Distinct_Values"),
        F.max(F.length(v)).cast("int").alias("Max_Length"),
    )


def listed_twice(hotels: DataFrame, key: str = "Hotel_ID", attribute: str = "Price_Range") -> DataFrame:
    """Dimension keys on two or more rows, with their sorted distinct attribute values."""
    return (
        hotels.groupBy(key)
        .agg(F.count(F.lit(1)).alias("Listings"), F.array_sort(F.collect_set(attribute)).alias("Price_Ranges"))
        .filter(F.col("Listings") >= 2)
    )


def double_paid(payments: DataFrame, key: str = "Booking_ID") -> DataFrame:
    """Booking references on two or more payment rows.

    The distinct count is planned by Spark as a two-level aggregation, and the status set
    holds at most the few distinct statuses, so a hot reference stays cheap.
    """
    return (
        payments.filter(~blank(key))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("Payments"),
            F.count_distinct("Transaction_ID").alias("Distinct_Transactions"),
            F.array_sort(F.collect_set("Status")).alias("Statuses"),
        )
        .filter(F.col("Payments") >= 2)
    )


def retry_recovery(payments: DataFrame, key: str = "Booking_ID") -> DataFrame:
    """Per booking with a failed payment: failed attempts, later success, same IP.

    Aggregated per (booking, IP) first, so the same-IP test never gathers a booking's rows.
    """
    failed = F.col("Status") == F.lit("Failed")
    success = F.col("Status") == F.lit("Success")
    per_ip = payments.filter(~blank(key)).groupBy(key, "IP_Address").agg(
        F.count_if(failed).alias("f"),
        F.max(success).alias("s"),
    )
    return (
        per_ip.groupBy(key)
        .agg(
            F.sum("f").cast("long").alias("Failed_Attempts"),
            F.coalesce(F.max("s"), F.lit(False)).alias("Recovered"),
            F.coalesce(F.max((F.col("f") > 0) & F.col("s") & F.col("IP_Address").isNotNull()), F.lit(False)).alias("Same_IP"),
        )
        .filter(F.col("Failed_Attempts") > 0)
    )


# ----- issue lists ----------------------------------------------------------------------

def _issues(df: DataFrame, id_col: str, checks: list[tuple[str, Column, str]]) -> DataFrame:
    """One scan: an array of failed checks per row, exploded to one issue per failure."""
    entries = [F.when(cond, F.struct(F.lit(name).alias("Check"), F.col(value).alias("Value"))) for name, cond, value in checks]
    return df.select(F.col(id_col), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select(
        id_col, F.col("e.Check").alias("Check"), F.col("e.Value").alias("Value")
    )


def _duplicate_issues(df: DataFrame, id_col: str) -> DataFrame:
    return surplus_rows(df, id_col).select(id_col, F.lit("duplicate_id").alias("Check"), F.col(id_col).alias("Value"))


def booking_issues(raw: DataFrame, prefix: str = "BK", width: int = 11, max_date: str = MAX_BOOKING_DATE) -> DataFrame:
    """Every failed booking check, one row per raw row and failed check."""
    checks = [
        ("invalid_id", invalid_id("Booking_ID", prefix, width), "Booking_ID"),
        ("missing_name", blank("Customer_Name"), "Customer_Name"),
        ("malformed_date", malformed_date("Booking_Date", max_date), "Booking_Date"),
        ("unparseable_date", unreadable_date("Booking_Date"), "Booking_Date"),
        ("invalid_nights", invalid_number("Nights", 1), "Nights"),
        ("invalid_amount", invalid_number("Total_Amount", 1, reject_comma=True), "Total_Amount"),
        ("unknown_hotel", F.col("Hotel_ID") == F.lit("H_UNK"), "Hotel_ID"),
    ]
    return _issues(raw, "Booking_ID", checks).unionByName(_duplicate_issues(raw, "Booking_ID"))


def payment_issues(payments: DataFrame, bookings: DataFrame, prefix: str = "TR", width: int = 11,
                   booking_prefix: str = "BK", booking_width: int = 11) -> DataFrame:
    """Every failed payment check, including references to bookings that do not exist.

    The orphan test is a left anti join on the booking reference; unlike NOT IN, a NULL
    booking ID among the bookings does not hide orphans.
    """
    checks = [
        ("invalid_id", invalid_id("Transaction_ID", prefix, width), "Transaction_ID"),
        ("invalid_booking_ref", invalid_id("Booking_ID", booking_prefix, booking_width), "Booking_ID"),
        ("invalid_ip", invalid_ip("IP_Address"), "IP_Address"),
    ]
    per_row = _issues(payments, "Transaction_ID", checks)
    refs = payments.filter(~blank("Booking_ID")).select("Transaction_ID", "Booking_ID")
    known = bookings.select("Booking_ID").filter(F.col("Booking_ID").isNotNull())
    orphans = refs.join(known, "Booking_ID", "left_anti").select(
        "Transaction_ID", F.lit("orphan").alias("Check"), F.col("Booking_ID").alias("Value")
    )
    return per_row.unionByName(_duplicate_issues(payments, "Transaction_ID")).unionByName(orphans)
