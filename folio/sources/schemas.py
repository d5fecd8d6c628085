"""Declared schemas of the raw, clean and published tables.

Raw tables are all text so audits see exactly what arrived; cleaning types them once.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


HOTEL_COLUMNS = ("Hotel_ID", "Municipality", "Type", "Price_Range")
BOOKING_COLUMNS = ("Booking_ID", "Hotel_ID", "Customer_Name", "Booking_Date", "Nights", "Total_Amount")
PAYMENT_COLUMNS = ("Transaction_ID", "Booking_ID", "Payment_Method", "Country", "Status", "IP_Address")

HOTEL_SCHEMA = _text(*HOTEL_COLUMNS)
BOOKINGS_RAW_SCHEMA = _text(*BOOKING_COLUMNS)
TRANSACTIONS_RAW_SCHEMA = _text(*PAYMENT_COLUMNS)

PAYMENT_EVENTS_SCHEMA = StructType(
    [
        StructField("Event_ID", LongType(), True),
        StructField("Transaction_ID", StringType(), True),
        StructField("Status", StringType(), True),
        StructField("Event_Time", TimestampType(), True),
        StructField("Received_At", TimestampType(), True),
    ]
)

RESERVATIONS_SCHEMA = StructType(
    [
        StructField("Booking_ID", StringType(), True),
        StructField("Created_At", TimestampType(), True),
        StructField("Changed_At", TimestampType(), True),
        StructField("Check_In", DateType(), True),
        StructField("Check_Out", DateType(), True),
    ]
)
AMOUNT = DecimalType(10, 2)

BOOKINGS_CLEAN_SCHEMA = StructType(
    [
        StructField("Booking_ID", StringType(), True),
        StructField("Hotel_ID", StringType(), True),
        StructField("Customer_Name", StringType(), True),
        StructField("Booking_Date", DateType(), True),
        StructField("Nights", IntegerType(), True),
        StructField("Total_Amount", AMOUNT, True),
    ]
)

VIEW_COLUMNS = (
    "Booking_ID",
    "Customer_Name",
    "Country",
    "Booking_Date",
    "Nights",
    "Municipality",
    "Hotel_Type",
    "Price_Range",
    "Expected_Revenue",
    "Transaction_ID",
    "Payment_Method",
    "Transaction_Status",
    "IP_Address",
)
