"""Cleaning: typed, repaired columns derived from raw booking text.

Each step adds one column and leaves the raw columns untouched, so audits and cleaning can
run on the same scan. Name cleaning is four ordered steps: honorifics, proper case,
suffixes, surname spellings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.expressions import (
    ascii_lower,
    ascii_upper,
    at_least,
    fence,
    iso_date,
    number_decimal,
    number_text,
    text_at_least,
)

# The sentinel for an unknown hotel and its readable label.
UNKNOWN_HOTEL = {"H_UNK": "Unknown Hotel"}
# Titles removed from guest names, one pass each, in this order.
HONORIFICS = ("Mr.", "Mrs.", "Dr.")
# Generational suffixes recased, and degrees deleted in this order, when a name ends in one.
SUFFIX_RECASE = {" iii": " III", " jr.": " Jr."}
SUFFIX_DROP = (" phd", " dvm", " dds", " md")
SUFFIX_ENDINGS = ("iii", "jr.", "md", "dds", "dvm", "phd")
# Known surname misspellings and their correction.
SURNAME_FIXES = {"Oconnor": "O'Connor"}
# The columns that cleaning changes.
CLEANED = ("Hotel_ID", "Customer_Name", "Booking_Date", "Nights", "Total_Amount")


def recode(df: DataFrame, column: str, mapping: Mapping[str, str] = UNKNOWN_HOTEL, out: str | None = None) -> DataFrame:
    """Replace exact values by labels; other values, NULL and empty pass through."""
    c = F.col(column)
    expr = c
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)).otherwise(expr)
    return df.withColumn(out or column, expr)


def honorific_pass(name: Column, title: str) -> Column:
    """One pass: when the untrimmed name starts with the title and a space (ASCII case
    ignored), every title-case, upper-case and lower-case occurrence with its space goes."""
    head = title + " "
    guard = ascii_lower(F.substring(name, 1, len(head))) == F.lit(head.lower())
    stripped = name
    for form in (head, head.upper(), head.lower()):
        stripped = F.replace(stripped, F.lit(form), F.lit(""))
    return F.when(guard, stripped).otherwise(name)


def strip_honorifics(df: DataFrame, column: str = "Customer_Name", out: str = "Name_Stripped",
                     titles: Sequence[str] = HONORIFICS) -> DataFrame:
    """Remove the titles, one projection per pass so the plan stays linear in size."""
    df = df.withColumn(out, F.col(column))
    for title in titles:
        df = df.withColumn(out, honorific_pass(F.col(out), title))
    return df


def _capitalised(part: Column) -> Column:
    """First character upper-cased, the rest lower-cased (ASCII letters only)."""
    return F.concat(ascii_upper(F.substring(part, 1, 1)), ascii_lower(F.substring(part, F.lit(2), F.lit(1 << 30))))


def proper_case(df: DataFrame, column: str = "Name_Stripped", out: str = "Name_Proper") -> DataFrame:
    """Proper case in small projections (trim and split point first) so each intermediate
    value is computed once and the generated code stays small."""
    df = df.withColumn("__t", F.trim(F.col(column)))
    df = df.withColumn("__pos", F.instr(F.col("__t"), " "))
    df = df.withColumn("__head", F.substring(F.col("__t"), F.lit(1), F.col("__pos") - 1)).withColumn(
        "__tail", F.substring(F.col("__t"), F.col("__pos") + 1, F.lit(1 << 30))
    )
    cased = F.when(F.col("__pos") > 0, F.concat(_capitalised(F.col("__head")), F.lit(" "), _capitalised(F.col("__tail"))))
    return df.withColumn(out, cased).drop("__t", "__pos", "__head", "__tail")


def suffixes_normalized(name: Column, recase: Mapping[str, str] = SUFFIX_RECASE,
                        drop: Sequence[str] = SUFFIX_DROP, endings: Sequence[str] = SUFFIX_ENDINGS,
                        low: Column | None = None) -> Column:
    """When the name ends in a listed suffix (ASCII case ignored), recase and delete the
    listed forms anywhere in it, case-sensitively, then trim."""
    low = ascii_lower(name) if low is None else low
    guard = F.lit(False)
    for e in endings:
        guard = guard | F.endswith(low, F.lit(e))
    fixed = name
    for a, b in recase.items():
        fixed = F.replace(fixed, F.lit(a), F.lit(b))
    for a in drop:
        fixed = F.replace(fixed, F.lit(a), F.lit(""))
    return F.when(guard, F.trim(fixed)).otherwise(name)


def normalize_suffixes(df: DataFrame, column: str = "Name_Proper", out: str = "Name_Suffixed") -> DataFrame:
    df = df.withColumn("__low", ascii_lower(F.col(column)))
    return df.withColumn(out, suffixes_normalized(F.col(column), low=F.col("__low"))).drop("__low")


def surnames_fixed(name: Column, mapping: Mapping[str, str] = SURNAME_FIXES) -> Column:
    """On names with a later token starting with O or o, replace known misspellings."""
    guard = F.contains(ascii_lower(name), F.lit(" o"))
    fixed = name
    for a, b in mapping.items():
        fixed = F.replace(fixed, F.lit(a), F.lit(b))
    return F.when(guard, fixed).otherwise(name)


def fix_spellings(df: DataFrame, column: str = "Name_Suffixed", out: str = "Name_Clean",
                  mapping: Mapping[str, str] = SURNAME_FIXES) -> DataFrame:
    return df.withColumn(out, surnames_fixed(F.col(column), mapping))


def clean_names(df: DataFrame, column: str = "Customer_Name") -> DataFrame:
    """All four name steps; adds Name_Stripped, Name_Proper, Name_Suffixed and Name_Clean."""
    df = strip_honorifics(df, column)
    df = proper_case(df)
    df = normalize_suffixes(df)
    return fence(fix_spellings(df), ["Name_Stripped", "Name_Proper", "Name_Suffixed", "Name_Clean"])


def clean_date(df: DataFrame, column: str = "Booking_Date", out: str = "Booking_Date_Clean") -> DataFrame:
    """The calendar date read from the trimmed text; NULL when unreadable. Late dates stay."""
    return df.withColumn(out, iso_date(F.trim(F.col(column))))


def whole_at_least(c: Column, minimum: int = 1) -> Column:
    """The number rounded down to an int when at least ``minimum``, else NULL."""
    return F.when(at_least(c, minimum), F.floor(number_decimal(c)).try_cast("int"))


def amount_at_least(c: Column, minimum: float = 1) -> Column:
    """The amount rounded half up to cents as decimal(10,2) when at least ``minimum``
    (compared before rounding); NULL when smaller, unreadable or too large to fit."""
    return F.when(at_least(c, minimum), F.round(number_decimal(c), 2).try_cast("decimal(10,2)"))


def null_below(df: DataFrame, column: str, minimum: float = 1, kind: str = "int", out: str | None = None) -> DataFrame:
    """Values below the minimum, blank or unreadable become NULL so averages skip them."""
    c = F.col(column)
    expr = whole_at_least(c, int(minimum)) if kind == "int" else amount_at_least(c, minimum)
    return df.withColumn(out or f"{column}_Clean", expr)


def clean_bookings(raw: DataFrame, keep: tuple[str, ...] = (), columns: Sequence[str] = CLEANED) -> DataFrame:
    """The typed clean bookings: every raw row kept, repeats included, columns cleaned.

    Booking_ID stays as received; Hotel_ID has the sentinel relabelled; the name goes
    through the four name steps; date, nights and amount are typed with NULL for bad values.
    ``columns`` names the cleaned columns that the caller needs; the others are neither read nor
    cleaned. ``keep`` names extra raw columns to pass through unchanged.
    """
    columns = [c for c in CLEANED if c in columns]
    if not columns:
        return raw.select("Booking_ID", *keep)
    if "Customer_Name" in columns:
        raw = clean_names(raw)
    numbers = [number_text(F.col(c)).alias(f"__{c}") for c in ("Nights", "Total_Amount") if c in columns]
    texts = [c for c in ("Hotel_ID", "Booking_Date") if c in columns]
    named = raw.select("Booking_ID", *keep, *texts, *(["Name_Clean"] if "Customer_Name" in columns else []), *numbers)
    nights, amount = F.col("__Nights"), F.col("__Total_Amount")
    typed = {
        "Hotel_ID": F.when(F.col("Hotel_ID") == F.lit("H_UNK"), F.lit(UNKNOWN_HOTEL["H_UNK"])).otherwise(F.col("Hotel_ID")),
        "Customer_Name": F.col("Name_Clean"),
        "Booking_Date": iso_date(F.trim(F.col("Booking_Date"))),
        "Nights": F.when(text_at_least(nights, 1), F.floor(nights.try_cast("decimal(38,18)")).try_cast("int")),
        "Total_Amount": F.when(text_at_least(amount, 1), F.round(amount.try_cast("decimal(38,18)"), 2).try_cast("decimal(10,2)")),
    }
    return fence(named.select("Booking_ID", *keep, *(typed[c].alias(c) for c in columns)), columns)
