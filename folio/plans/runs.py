"""Jobs and streams as functions of (spark, base_dir).

Each reads the project's tables from ``base_dir`` and keeps what it writes (published
tables, stream checkpoints, state) in a stable folder under the shared work folder named
by ``spark.checkpoint.dir``, keyed by job and input. Running one again resumes from its
checkpoint and returns the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import view
from folio.plans import jobs, merge
from folio.plans.reports import clean
from folio.session import state_path
from folio.sources import tables as T
from folio.streaming import feed as S


def clean_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.clean_bookings_job(spark, T.bookings_raw(spark, base_dir), state_path(spark, "clean_bookings", base_dir))


def publish_release_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = (T.bookings_raw(spark, base_dir), T.hotels(spark, base_dir), T.transactions_raw(spark, base_dir))
    return jobs.publish_release_job(spark, *tables, state_path(spark, "release", base_dir))


def audit_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.audit_bookings_job(spark, T.bookings_raw(spark, base_dir), state_path(spark, "audit_bookings", base_dir))


def audit_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.audit_transactions_job(spark, T.transactions_raw(spark, base_dir), T.bookings_raw(spark, base_dir), state_path(spark, "audit_transactions", base_dir))


def merge_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.merge_payment_status_job(spark, T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir), state_path(spark, "merge_payment_status", base_dir))


def incremental_bookings_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge what was added to the raw bookings table since the last run."""
    path = T.table_path(base_dir, "bookings_raw")
    return merge.merge_new_files(spark, path, state_path(spark, "incremental_bookings_merge", base_dir))


def settled_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = (T.bookings_raw(spark, base_dir), T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))
    return jobs.settled_bookings_job(spark, *sources, state_path(spark, "settled_bookings", base_dir))


def month_end_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = (T.bookings_raw(spark, base_dir), T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))
    return jobs.month_end_revenue_job(spark, *sources, state_path(spark, "month_end_revenue", base_dir))


def earned_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = (T.bookings_raw(spark, base_dir), T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir), T.reservations(spark, base_dir))
    return jobs.earned_revenue_job(spark, *sources, state_path(spark, "earned_revenue", base_dir))


def payment_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = (T.bookings_raw(spark, base_dir), T.transactions_raw(spark, base_dir), T.payment_events(spark, base_dir))
    return jobs.payment_features_job(spark, *sources, state_path(spark, "payment_features", base_dir))


def csv_intake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the base tables as CSV, take them in again and publish them under the work folder."""
    out = state_path(spark, "csv_intake", base_dir)
    paths = {name: T.table_path(f"{out}/csv", name, "csv") for name in ("hotel_master", "bookings_raw", "transactions_raw")}
    for name, path in paths.items():
        T.write_csv(T.load_table(spark, base_dir, name), path)
    return jobs.csv_intake_job(spark, paths, f"{out}/tables")


def nightly_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.nightly_reports_run(spark, base_dir, state_path(spark, "nightly_reports", base_dir))


def payment_status_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "payment_status_stream", base_dir)
    return S.payment_status_stream(spark, T.table_path(base_dir, "payment_events"), state)


def chargebacks_per_day_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "chargebacks_per_day_stream", base_dir)
    return S.chargebacks_per_day_stream(spark, T.table_path(base_dir, "payment_events"), state)


def event_lateness_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "event_lateness_stream", base_dir)
    return S.event_lateness_stream(spark, T.table_path(base_dir, "payment_events"), state)


def dynamic_ip_blacklist_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "dynamic_ip_blacklist_stream", base_dir)
    return S.dynamic_ip_blacklist_stream(spark, T.table_path(base_dir, "payment_events"), T.transactions_raw(spark, base_dir), state)


def chargeback_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "chargeback_alert_stream", base_dir)
    bookings = clean(spark, base_dir, "Hotel_ID", "Total_Amount")
    return S.chargeback_alert_stream(spark, T.table_path(base_dir, "payment_events"), T.transactions_raw(spark, base_dir), bookings, T.hotels(spark, base_dir), state)


def blocked_payments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    state = state_path(spark, "blocked_payments_stream", base_dir)
    payments = T.transactions_raw(spark, base_dir)
    v = view.enrich(clean(spark, base_dir, "Hotel_ID"), T.hotels(spark, base_dir), payments)
    return S.blocked_payments_stream(spark, T.table_path(base_dir, "payment_events"), payments, v, state)
