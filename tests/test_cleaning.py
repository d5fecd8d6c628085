"""Hand-derived cases for the cleaning rules."""

from decimal import Decimal

import datetime as dt
import pytest

from folio.operators import cleaning
from folio.sources.schemas import BOOKINGS_RAW_SCHEMA

NAME_CASES = [
    ("MR. BEN COLE", "Ben Cole"),
    ("mrs. ada gray", "Ada Gray"),
    ("Dr. Eva Hale PhD", "Eva Hale"),
    ("Ms. Gia Pike", "Ms. Gia pike"),
    ("mR. Dan Ely", "Mr. Dan ely"),
    ("Mr. Dr. Dan Ely", "Dan Ely"),
    ("Dr. Mr. Dan Ely", "Mr. Dan ely"),
    (" Mr. Dan Ely", "Mr. Dan ely"),
    ("FINN FORD JR.", "Finn Ford Jr."),
    ("finn ford iii", "Finn Ford III"),
    ("Finn Ford II", "Finn Ford ii"),
    ("Ben Md", "Ben Md"),
    ("Ada Ely Mdina MD", "Ada Elyina"),
    ("cleo oconnor", "Cleo O'Connor"),
    ("Cleo O'Connor", "Cleo O'connor"),
    ("Ada McCole", "Ada Mccole"),
    ("ada  gray", "Ada  gray"),
    ("ÉVA ÖST", "Éva Öst"),
    ("éva öst", "éva öst"),
    ("Solo", None),
    ("", None),
    (None, None),
]


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, BOOKINGS_RAW_SCHEMA)


def test_names(spark):
    rows = [(f"BK_{i:010d}", "SAN1", name, "2025-03-01", "1", "10.00") for i, (name, _) in enumerate(NAME_CASES)]
    got = {r.Booking_ID: r.Customer_Name for r in cleaning.clean_bookings(raw_rows(spark, rows)).collect()}
    for i, (name, want) in enumerate(NAME_CASES):
        assert got[f"BK_{i:010d}"] == want, name


@pytest.mark.parametrize(
    "text, want",
    [
        ("2026-02-28", dt.date(2026, 2, 28)),
        ("2026-03-01", dt.date(2026, 3, 1)),
        ("2025-13-01", None),
        ("2025-02-30", None),
        ("2025/03/01", None),
        ("2025-3-1", None),
        ("1/3/2025", None),
        ("", None),
        (None, None),
        ("2025-03-01 10:00:00", dt.date(2025, 3, 1)),
        ("2025-03-01T10:00:00", dt.date(2025, 3, 1)),
        (" 2025-03-01 ", dt.date(2025, 3, 1)),
    ],
)
def test_dates(spark, text, want):
    df = raw_rows(spark, [("BK_0000000001", "SAN1", "A B", text, "1", "1.00")])
    assert cleaning.clean_bookings(df).first().Booking_Date == want


@pytest.mark.parametrize(
    "nights, want",
    [("-1", None), ("0", None), ("", None), (None, None), ("two", None), ("4.0", 4), (" 4", 4), ("3.7", 3),
     ("99999999999", None), ("12", 12)],
)
def test_nights(spark, nights, want):
    df = raw_rows(spark, [("BK_0000000001", "SAN1", "A B", "2025-03-01", nights, "1.00")])
    assert cleaning.clean_bookings(df).first().Nights == want


@pytest.mark.parametrize(
    "amount, want",
    [("-160.00", None), ("0.996", None), ("0.00", None), ("12,50", None), ("1,234.50", None), ("", None), (None, None),
     ("N/A", None), ("123456789.00", None), ("1515.7", Decimal("1515.70")), ("1.005", Decimal("1.01")), ("1", Decimal("1.00"))],
)
def test_amounts(spark, amount, want):
    df = raw_rows(spark, [("BK_0000000001", "SAN1", "A B", "2025-03-01", "1", amount)])
    assert cleaning.clean_bookings(df).first().Total_Amount == want


def test_unknown_hotel_and_row_count(spark):
    rows = [("BK_1", "H_UNK", None, None, None, None), ("BK_1", "h_unk", None, None, None, None), ("BK_1", None, None, None, None, None)]
    got = [r.Hotel_ID for r in cleaning.clean_bookings(raw_rows(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(["Unknown Hotel", "h_unk", None], key=str)
