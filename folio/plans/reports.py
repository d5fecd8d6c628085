"""Reports as functions of (spark, base_dir): each reads the project's tables from a folder
of ``<table>.parquet`` files and returns the report as a lazy DataFrame.

These are what a scheduler or a notebook calls; the operators they wire together live in
``folio.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning, fraud, patterns, quality, revenue, review, spelling, view
from folio.operators.feed import chargeback_lag, current_status, pending_aging, status_mismatches
from folio.operators.graph import ip_clusters
from folio.operators.model import chargeback_risk
from folio.operators.synthetic import synthetic_bookings, synthetic_payments
from folio.plans.merge import flat, latest_versions
from folio.session import work_dir
from folio.sources import tables as T


# ----- shared building blocks -----------------------------------------------------------

def clean(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The clean bookings, computed from the raw table: Booking_ID and the named columns, or all."""
    return cleaning.clean_bookings(T.bookings_raw(spark, base_dir), columns=columns or cleaning.CLEANED)


def analytics_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analytical view, registered as ``analytics_view`` for SQL reports."""
    return T.register_view(_view(spark, base_dir), "analytics_view")


def analytics_view_known_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    return view.enrich(clean(spark, base_dir), T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir), hotel_join="inner")


def _view(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The view with the named booking columns, or all; hotels and payments are always joined."""
    bookings = clean(spark, base_dir, *(("Hotel_ID", *columns) if columns else ()))
    return view.enrich(bookings, T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir))


def _totals(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The view for totals of revenue, with counted payments."""
    bookings = clean(spark, base_dir, "Hotel_ID", "Total_Amount", *columns)
    return view.enrich_counted(bookings, T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir))


def _listed_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings paid from blacklisted addresses. The blacklist is written once and then read twice."""
    work_dir(spark)
    listed = ip_blacklist(spark, base_dir).checkpoint()
    payments = fraud.payments_from(T.transactions_raw(spark, base_dir), listed)
    bookings = clean(spark, base_dir, "Hotel_ID", "Customer_Name", "Booking_Date", "Total_Amount")
    return fraud.linked_activity(view.enrich(bookings, T.hotels(spark, base_dir), payments))


# ----- cleaning steps -------------------------------------------------------------------

def recode_unknown_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = T.bookings_raw(spark, base_dir)
    return cleaning.recode(raw, "Hotel_ID", out="Hotel_ID_Clean").select("Booking_ID", "Hotel_ID", "Hotel_ID_Clean")


def strip_honorifics(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.strip_honorifics(T.bookings_raw(spark, base_dir)).select("Booking_ID", "Customer_Name", "Name_Stripped")


def proper_case_names(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = T.bookings_raw(spark, base_dir)
    return cleaning.proper_case(cleaning.strip_honorifics(raw)).select("Booking_ID", "Customer_Name", "Name_Proper")


def normalize_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = T.bookings_raw(spark, base_dir)
    named = cleaning.normalize_suffixes(cleaning.proper_case(cleaning.strip_honorifics(raw)))
    return named.select("Booking_ID", "Customer_Name", "Name_Suffixed")


def fix_surnames(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_names(T.bookings_raw(spark, base_dir)).select("Booking_ID", "Customer_Name", "Name_Clean")


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_date(T.bookings_raw(spark, base_dir)).select("Booking_ID", "Booking_Date", "Booking_Date_Clean")


def clean_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_below(T.bookings_raw(spark, base_dir), "Nights", 1, "int").select("Booking_ID", "Nights", "Nights_Clean")


def clean_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_below(T.bookings_raw(spark, base_dir), "Total_Amount", 1, "decimal").select(
        "Booking_ID", "Total_Amount", "Total_Amount_Clean"
    )


# ----- audits ---------------------------------------------------------------------------

def invalid_booking_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_ids(T.bookings_raw(spark, base_dir), "Booking_ID", "BK", 11)


def invalid_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_ids(T.transactions_raw(spark, base_dir), "Transaction_ID", "TR", 11)


def invalid_payment_booking_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_ids(T.transactions_raw(spark, base_dir), "Booking_ID", "BK", 11)


def malformed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.malformed_dates(T.bookings_raw(spark, base_dir))


def unparseable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unparseable_dates(T.bookings_raw(spark, base_dir))


def invalid_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_numbers(T.bookings_raw(spark, base_dir), "Nights", 1)


def invalid_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_numbers(T.bookings_raw(spark, base_dir), "Total_Amount", 1, reject_comma=True)


def invalid_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_ips(T.transactions_raw(spark, base_dir))


def duplicate_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicates(T.bookings_raw(spark, base_dir), "Booking_ID")


def duplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicates(T.transactions_raw(spark, base_dir), "Transaction_ID")


def multi_token_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.multi_token_names(T.bookings_raw(spark, base_dir))


def surname_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.surname_candidates(T.bookings_raw(spark, base_dir))


def surname_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return spelling.surname_repairs(clean(spark, base_dir, "Customer_Name"))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.distinct_values(T.bookings_raw(spark, base_dir), T.transactions_raw(spark, base_dir))


def unknown_hotel_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_hotel_count(T.bookings_raw(spark, base_dir))


def missing_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_name_count(T.bookings_raw(spark, base_dir))


def orphan_payment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_count(T.transactions_raw(spark, base_dir), T.bookings_raw(spark, base_dir))


def raw_bookings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(T.bookings_raw(spark, base_dir))


def hotel_master_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.listed_twice(T.hotels(spark, base_dir))


def double_paid_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.double_paid(T.transactions_raw(spark, base_dir))


def retry_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.retry_recovery(T.transactions_raw(spark, base_dir))


# ----- revenue --------------------------------------------------------------------------

def revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_buckets(_totals(spark, base_dir))


def financial_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.reconcile(_totals(spark, base_dir), clean(spark, base_dir, "Total_Amount"))


def location_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.segment_risk(_totals(spark, base_dir))


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.order_value(_totals(spark, base_dir))


def payment_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.funnel(_totals(spark, base_dir))


def join_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.join_loss(clean(spark, base_dir, "Hotel_ID", "Total_Amount"), T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir))


def payment_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.outcome_rates(_totals(spark, base_dir))


def order_value_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.order_value_lift(_totals(spark, base_dir))


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_rollup(_totals(spark, base_dir))


def monthly_revenue_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_confirmed(_totals(spark, base_dir, "Booking_Date"))


def daily_booking_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.daily_volume(clean(spark, base_dir, "Booking_Date", "Total_Amount"))


def room_nights_by_hotel_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.room_nights(clean(spark, base_dir, "Hotel_ID", "Booking_Date", "Nights"))


def payment_coverage_by_hotel(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.payment_coverage(clean(spark, base_dir, "Hotel_ID", "Total_Amount"), T.transactions_raw(spark, base_dir))


def unpaid_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.unpaid(clean(spark, base_dir, "Hotel_ID", "Booking_Date", "Total_Amount"), T.transactions_raw(spark, base_dir))


# ----- fraud ----------------------------------------------------------------------------

def guest_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.guest_risk(_view(spark, base_dir))


def ip_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.ip_blacklist(_view(spark, base_dir, "Hotel_ID"))


def blacklisted_ip_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _listed_activity(spark, base_dir)


def high_value_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.high_value_alerts(_view(spark, base_dir, "Customer_Name", "Total_Amount"))


def revenue_per_night(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.unit_revenue(_view(spark, base_dir, "Nights", "Total_Amount"))


def chargeback_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.risk_profile(_view(spark, base_dir, "Nights", "Total_Amount"))


def chargeback_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.cadence(_view(spark, base_dir, "Booking_Date", "Total_Amount"))


def ip_identity_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.identity_reuse(_listed_activity(spark, base_dir))


def strong_auth_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.step_up(_view(spark, base_dir, "Customer_Name", "Nights", "Total_Amount"))


def high_risk_origin_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.high_risk_origins(_view(spark, base_dir, "Hotel_ID"))


def country_method_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.country_method_risk(_view(spark, base_dir, "Hotel_ID"))


def guest_booking_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.guest_history(_view(spark, base_dir, "Customer_Name", "Booking_Date", "Total_Amount"))


def top_shared_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.top_shared_ips(T.transactions_raw(spark, base_dir), clean(spark, base_dir, "Customer_Name"))


def approx_distinct_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.approx_guests(_view(spark, base_dir, "Customer_Name"))


def amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.amount_quantiles(_view(spark, base_dir, "Total_Amount"))


def ip_booking_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return ip_clusters(T.transactions_raw(spark, base_dir))


def chargeback_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return chargeback_risk(_view(spark, base_dir, "Nights", "Total_Amount"))


# ----- reviews --------------------------------------------------------------------------

def price_band_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.outside_price_band(clean(spark, base_dir, "Hotel_ID", "Nights", "Total_Amount"), T.hotels(spark, base_dir))


def payer_country_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    bookings = clean(spark, base_dir, "Hotel_ID", "Total_Amount")
    return review.payer_mix(view.enrich_counted(bookings, T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir), by=("Country",)))


def name_cleaning_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.name_changes(T.bookings_raw(spark, base_dir).select("Customer_Name"))


def blacklist_hits_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.blacklist_hits(T.payment_events(spark, base_dir), T.transactions_raw(spark, base_dir), clean(spark, base_dir, "Booking_Date"))


def fraud_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    bookings = clean(spark, base_dir, "Hotel_ID", "Nights", "Total_Amount")
    kinds = ("Transaction_Status", "Country", "Payment_Method")
    return review.rule_backtest(view.enrich_counted(bookings, T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir), by=kinds))


def booking_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.lead_times(clean(spark, base_dir, "Hotel_ID"), T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir), T.reservations(spark, base_dir))


def ip_payment_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.payment_velocity(T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))


def orphan_payment_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.repair_orphans(T.transactions_raw(spark, base_dir), T.bookings_raw(spark, base_dir))


# ----- payment feed (batch) -------------------------------------------------------------

def current_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_status(T.payment_events(spark, base_dir))


def pending_payments_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_aging(T.payment_events(spark, base_dir))


def status_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_mismatches(T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))


def chargeback_lag_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return chargeback_lag(T.payment_events(spark, base_dir))


# ----- stand-in data --------------------------------------------------------------------

def stand_in_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many stand-in bookings as the raw bookings table has rows."""
    n = T.bookings_raw(spark, base_dir).count()
    return synthetic_bookings(spark.range(n), T.hotels(spark, base_dir))


def stand_in_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return synthetic_payments(T.bookings_raw(spark, base_dir), T.hotels(spark, base_dir))


# ----- patterns of chargebacks --------------------------------------------------------------

def chargeback_pattern_search(spark: SparkSession, base_dir: str) -> DataFrame:
    bookings = patterns.one_of_each_kind(clean(spark, base_dir, "Hotel_ID", "Nights", "Total_Amount"))
    return patterns.chargeback_patterns(view.enrich(bookings, T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir)))


def chargeback_outbreaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.chargeback_outbreaks(_view(spark, base_dir, "Booking_Date"))


def chargeback_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    bookings = flat(latest_versions(T.bookings_raw(spark, base_dir), columns=("Total_Amount",)))
    return patterns.chargeback_forecast(bookings, T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))
