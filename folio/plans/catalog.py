"""The reports exported by the nightly run, each a function of its ``Sources``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from folio.operators import feed, fraud, patterns, quality, revenue, review
from folio.operators.graph import ip_clusters
from folio.operators.model import chargeback_risk
from folio.operators.spelling import surname_repairs
from folio.operators.view import PAYMENTS, enrich
from folio.plans.merge import flat, latest_versions


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become ';'-joined text so every report fits a CSV file."""
    return df.select(*[F.array_join(F.col(f.name), ";").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
                       for f in df.schema.fields])


@dataclass(frozen=True)
class Sources:
    """What reports are made from: the analytical view, its form with counted payments for totals,
    clean bookings, hotels, raw payments and raw bookings. The payment feed and the reservations are
    None where the folder lacks them."""

    view: DataFrame
    totals: DataFrame
    bookings: DataFrame
    hotels: DataFrame
    payments: DataFrame
    raw: DataFrame
    events: DataFrame | None = None
    reservations: DataFrame | None = None


def _activity(v: DataFrame) -> DataFrame:
    return fraud.linked_activity(fraud.payments_from(v, fraud.ip_blacklist(v)))


REPORTS = {
    "analytics_view": lambda s: s.view,
    "analytics_view_known_hotels": lambda s: enrich(s.bookings, s.hotels, s.payments, hotel_join="inner"),
    "revenue_by_status": lambda s: revenue.revenue_buckets(s.totals),
    "financial_reconciliation": lambda s: revenue.reconcile(s.totals, s.bookings),
    "location_risk": lambda s: revenue.segment_risk(s.totals),
    "average_order_value": lambda s: revenue.order_value(s.totals),
    "payment_funnel": lambda s: revenue.funnel(s.totals),
    "join_loss_audit": lambda s: revenue.join_loss(s.bookings, s.hotels, s.payments),
    "payment_outcome_rates": lambda s: revenue.outcome_rates(s.totals),
    "order_value_lift": lambda s: revenue.order_value_lift(s.totals),
    "revenue_rollup": lambda s: revenue.revenue_rollup(s.totals),
    "monthly_revenue_by_town": lambda s: revenue.monthly_confirmed(s.totals),
    "daily_booking_volume": lambda s: revenue.daily_volume(s.bookings),
    "room_nights_by_hotel_month": lambda s: revenue.room_nights(s.bookings),
    "payment_coverage_by_hotel": lambda s: revenue.payment_coverage(s.bookings, s.payments),
    "unpaid_bookings": lambda s: revenue.unpaid(s.bookings, s.payments),
    "guest_risk": lambda s: fraud.guest_risk(s.view),
    "ip_blacklist": lambda s: fraud.ip_blacklist(s.view),
    "blacklisted_ip_activity": lambda s: _activity(s.view),
    "high_value_alerts": lambda s: fraud.high_value_alerts(s.view),
    "revenue_per_night": lambda s: fraud.unit_revenue(s.view),
    "chargeback_profile": lambda s: fraud.risk_profile(s.view),
    "chargeback_cadence": lambda s: fraud.cadence(s.view),
    "ip_identity_reuse": lambda s: fraud.identity_reuse(_activity(s.view)),
    "strong_auth_candidates": lambda s: fraud.step_up(s.view),
    "high_risk_origin_ips": lambda s: fraud.high_risk_origins(s.view),
    "country_method_risk": lambda s: fraud.country_method_risk(s.view),
    "guest_booking_history": lambda s: fraud.guest_history(s.view),
    "top_shared_ips": lambda s: fraud.top_shared_ips(s.payments, s.bookings),
    "hotel_master_duplicates": lambda s: quality.listed_twice(s.hotels),
    "double_paid_bookings": lambda s: quality.double_paid(s.payments),
    "retry_recovery": lambda s: quality.retry_recovery(s.payments),
    "orphan_payment_count": lambda s: quality.orphan_count(s.payments, s.raw),
    "approx_distinct_guests": lambda s: fraud.approx_guests(s.view),
    "amount_quantiles": lambda s: fraud.amount_quantiles(s.view),
    "price_band_check": lambda s: review.outside_price_band(s.bookings, s.hotels),
    "fraud_rule_backtest": lambda s: review.rule_backtest(s.view.withColumn(PAYMENTS, F.lit(1))),
    "payer_country_mix": lambda s: review.payer_mix(s.view.filter("Country IS NOT NULL").withColumn(PAYMENTS, F.lit(1))),
    "name_cleaning_changes": lambda s: review.name_changes(s.raw),
    "orphan_payment_repair": lambda s: review.repair_orphans(s.payments, s.raw),
    "raw_bookings_profile": lambda s: quality.column_profile(s.raw),
    "distinct_values": lambda s: quality.distinct_values(s.raw, s.payments),
    "unknown_hotel_count": lambda s: quality.unknown_hotel_count(s.raw),
    "missing_name_count": lambda s: quality.missing_name_count(s.raw),
    "multi_token_names": lambda s: quality.multi_token_names(s.raw),
    "surname_candidates": lambda s: quality.surname_candidates(s.raw),
    "unparseable_dates": lambda s: quality.unparseable_dates(s.raw),
    "malformed_dates": lambda s: quality.malformed_dates(s.raw),
    "invalid_nights": lambda s: quality.invalid_numbers(s.raw, "Nights", 1),
    "invalid_amounts": lambda s: quality.invalid_numbers(s.raw, "Total_Amount", 1, reject_comma=True),
    "invalid_booking_ids": lambda s: quality.invalid_ids(s.raw, "Booking_ID", "BK", 11),
    "invalid_transaction_ids": lambda s: quality.invalid_ids(s.payments, "Transaction_ID", "TR", 11),
    "invalid_payment_booking_ids": lambda s: quality.invalid_ids(s.payments, "Booking_ID", "BK", 11),
    "invalid_ips": lambda s: quality.invalid_ips(s.payments),
    "duplicate_bookings": lambda s: quality.duplicates(s.raw, "Booking_ID"),
    "duplicate_transactions": lambda s: quality.duplicates(s.payments, "Transaction_ID"),
    "ip_booking_clusters": lambda s: ip_clusters(s.payments),
    "chargeback_risk_model": lambda s: chargeback_risk(s.view),
    "chargeback_pattern_search": lambda s: patterns.chargeback_patterns(enrich(patterns.one_of_each_kind(s.bookings), s.hotels, s.payments)),
    "chargeback_outbreaks": lambda s: patterns.chargeback_outbreaks(s.view),
    "chargeback_forecast": lambda s: patterns.chargeback_forecast(flat(latest_versions(s.raw, columns=("Total_Amount",))), s.payments, s.events),
    "surname_repairs": lambda s: surname_repairs(s.bookings),
    "booking_issues": lambda s: quality.booking_issues(s.raw),
    "payment_issues": lambda s: quality.payment_issues(s.payments, s.raw),
    "pending_payments_aging": lambda s: feed.pending_aging(s.events),
    "status_mismatch_audit": lambda s: feed.status_mismatches(s.payments, s.events),
    "chargeback_lag": lambda s: feed.chargeback_lag(s.events),
    "blacklist_hits_by_day": lambda s: review.blacklist_hits(s.events, s.payments, s.bookings),
    "ip_payment_velocity": lambda s: review.payment_velocity(s.payments, s.events),
    "booking_lead_time": lambda s: review.lead_times(s.bookings, s.hotels, s.payments, s.reservations),
}
# Reports that need a source which not every folder has.
NEEDS = {
    **dict.fromkeys(("pending_payments_aging", "status_mismatch_audit", "chargeback_lag", "blacklist_hits_by_day", "ip_payment_velocity", "chargeback_forecast"), "events"),
    "booking_lead_time": "reservations",
}
