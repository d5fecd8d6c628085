"""Batch jobs that publish tables: cleaning, releases, audits, status merge, ledger, CSV intake and
the nightly export of every report.

Jobs take their input and output locations as arguments. What a job publishes is written beside the
version in use, checked, and only then shown to readers (``folio.sources.releases``). A job returns what it
published, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning, quality, view
from folio.operators.feed import merge_status
from folio.operators.history import earned_by_night, month_end_revenue, payment_facts, payment_features
from folio.operators.review import settle
from folio.plans.catalog import NEEDS, REPORTS, Sources, csv_ready
from folio.plans.merge import flat, latest_versions
from folio.sources import tables as T
from folio.sources.releases import publish, read_release


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RowCountMismatch(RuntimeError):
    pass


class TotalMismatch(RuntimeError):
    pass


def _check_rows(raw: DataFrame, name: str) -> Callable[[dict[str, DataFrame]], None]:
    def check(written: dict[str, DataFrame]) -> None:
        raw_rows, clean_rows = raw.count(), written[name].count()
        if raw_rows != clean_rows:
            raise RowCountMismatch(f"clean bookings have {clean_rows} rows, raw bookings {raw_rows}")

    return check


def clean_bookings_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Take raw bookings as text, clean every column, check that no row was lost or added, and publish the typed table."""
    return publish(spark, out_dir, {"bookings_clean": cleaning.clean_bookings(raw)}, _check_rows(raw, "bookings_clean"))["bookings_clean"]


def publish_release_job(spark: SparkSession, raw: DataFrame, hotels: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Publish clean bookings, hotels, payments and the analytical view as one release.

    Returns what readers now see: for each table its rows, the distinct values of its first column and its revenue."""
    tables = {
        "bookings_clean": cleaning.clean_bookings(raw), "hotel_master": hotels, "transactions_raw": payments,
        "analytics_view": lambda written: view.enrich(written["bookings_clean"], written["hotel_master"], written["transactions_raw"]),
    }
    released = publish(spark, out_dir, tables, _check_rows(raw, "bookings_clean"))
    revenue = {"bookings_clean": "Total_Amount", "analytics_view": "Expected_Revenue"}
    summary = [
        released[name].agg(
            F.lit(name).alias("Table_Name"), F.count(F.lit(1)).alias("Rows"), F.count_distinct(released[name].columns[0]).alias("IDs"),
            (F.sum(revenue[name]) if name in revenue else F.lit(None)).cast("decimal(20,2)").alias("Revenue"))
        for name in tables
    ]
    return reduce(DataFrame.unionByName, summary)


def audit_bookings_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Publish every failed booking check as one issue list; the raw table is only read."""
    return publish(spark, out_dir, {"issues": quality.booking_issues(raw)})["issues"]


def audit_transactions_job(spark: SparkSession, payments: DataFrame, bookings: DataFrame, out_dir: str) -> DataFrame:
    """Publish every failed payment check, orphans included, as one issue list."""
    return publish(spark, out_dir, {"issues": quality.payment_issues(payments, bookings)})["issues"]


def merge_payment_status_job(spark: SparkSession, payments: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Publish the payment snapshot updated with the feed's current statuses. The output is a
    function of the inputs only, so rerunning with the same feed publishes the same rows."""
    return publish(spark, out_dir, {"payments": merge_status(payments, events)})["payments"]


# ----- ledger and intake -------------------------------------------------------------------

def settled_bookings_job(spark: SparkSession, raw: DataFrame, payments: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Publish the ledger of bookings, each once in its latest version with its final payment outcome,
    after a check that its total is that of the bookings."""

    def check(written: dict[str, DataFrame]) -> None:
        booked, settled = (written[name].agg(F.sum("Total_Amount")).first()[0] for name in ("bookings", "ledger"))
        if booked != settled:
            raise TotalMismatch(f"the ledger adds up to {settled}, the bookings to {booked}")

    tables = {"bookings": flat(latest_versions(raw)), "ledger": lambda written: settle(written["bookings"], payments, events)}
    return publish(spark, out_dir, tables, check)["ledger"]


def month_end_revenue_job(spark: SparkSession, raw: DataFrame, payments: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Publish revenue by outcome as it was known at each month's end. Months before the last one published are
    closed: they stay as they are, whatever changes later in any table."""
    bookings = flat(latest_versions(raw, columns=("Total_Amount",)))
    months = month_end_revenue(bookings, payments, events)
    before = read_release(spark, out_dir).get("months")
    if before is not None:
        open_month = before.agg(F.max("Month")).scalar()
        months = before.filter(F.col("Month") < open_month).unionByName(months.filter(F.coalesce(F.col("Month") >= open_month, F.lit(True))))
    return publish(spark, out_dir, {"months": months})["months"]


def earned_revenue_job(spark: SparkSession, raw: DataFrame, payments: DataFrame, events: DataFrame, reservations: DataFrame, out_dir: str) -> DataFrame:
    """Publish the calendar of occupied rooms and earned revenue, after a check that it earns what the ledger says."""

    def check(written: dict[str, DataFrame]) -> None:
        for outcome, column in (("Success", "Revenue_Confirmed"), ("Chargeback", "Revenue_At_Risk")):
            booked = written["ledger"].filter(F.col("Outcome") == outcome).agg(F.coalesce(F.sum("Total_Amount"), F.lit(0))).first()[0]
            earned = written["calendar"].agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
            if booked != earned:
                raise TotalMismatch(f"the calendar has {earned} of outcome {outcome}, the ledger {booked}")

    tables = {"ledger": settle(flat(latest_versions(raw)), payments, events), "calendar": lambda written: earned_by_night(written["ledger"], reservations)}
    return publish(spark, out_dir, tables, check)["calendar"]


def payment_features_job(spark: SparkSession, raw: DataFrame, payments: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Publish what was known of each payment's address, hotel and guest when it was made, for models to train on."""
    tables = {"facts": payment_facts(flat(latest_versions(raw)), payments, events), "features": lambda written: payment_features(written["facts"])}
    return publish(spark, out_dir, tables)["features"]


def csv_intake_job(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load headered CSV files by table name and publish them as tables that every report can read.

    Malformed records are set aside with their text in ``malformed``, whose rows are their count. Returns
    every loaded record as its table's name and its values."""
    loaded = None
    for name, path in csv_paths.items():
        schema = T.TABLE_SCHEMAS[name]
        T.save_table(T.read_raw(spark, path, schema, "csv"), T.table_path(out_dir, name))
        T.save_table(T.malformed_records(spark, path, schema), f"{out_dir}/malformed/Table_Name={name}")
        records = T.load_table(spark, out_dir, name).select(F.lit(name).alias("Table_Name"), F.array(*schema.names).alias("Fields"))
        loaded = records if loaded is None else loaded.unionByName(records)
    return loaded


# ----- nightly run ------------------------------------------------------------------------

def _table_if_there(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    try:
        return T.load_table(spark, base_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def nightly_reports_run(spark: SparkSession, base_dir: str, out_dir: str,
                        reports: dict[str, Callable[[Sources], DataFrame]] = REPORTS) -> DataFrame:
    """Clean the bookings, build the view once, and export every report as headered CSV, compressed by gzip, under
    ``out_dir/reports/<report>``. Returns the manifest (report, rows written), empty reports included.
    Reports on the payment feed or on reservations have NULL rows, and no file, where the folder lacks that table.

    During the run, each query's shuffle files are removed when it ends; else those of all reports would pile up."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return _export_reports(spark, base_dir, out_dir, reports)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _export_reports(spark: SparkSession, base_dir: str, out_dir: str, reports: dict[str, Callable[[Sources], DataFrame]]) -> DataFrame:
    raw, hotels, payments = (T.load_table(spark, base_dir, name) for name in ("bookings_raw", "hotel_master", "transactions_raw"))
    made = publish(spark, out_dir, {
        "bookings_clean": cleaning.clean_bookings(raw), "analytics_view": lambda written: view.enrich(written["bookings_clean"], hotels, payments),
        "totals": lambda written: view.enrich_counted(written["bookings_clean"], hotels, payments),
    }, _check_rows(raw, "bookings_clean"))
    sources = Sources(T.register_view(made["analytics_view"], "analytics_view"), made["totals"], made["bookings_clean"], hotels, payments, raw,
                      _table_if_there(spark, base_dir, "payment_events"), _table_if_there(spark, base_dir, "reservations"))
    manifest = []
    for name, build in reports.items():
        if name in NEEDS and getattr(sources, NEEDS[name]) is None:
            manifest.append((name, None))
            continue
        written = Observation(name)
        T.write_csv(csv_ready(build(sources)).observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir}/reports/{name}", compression="gzip")
        manifest.append((name, written.get["rows"]))
    return spark.createDataFrame(manifest, "Report string, Rows long")
