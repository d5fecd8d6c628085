"""CSV tables give the same rows as Parquet ones, malformed records are set aside, and stand-in IDs are unique."""

import tempfile

from compare import bag
from folio.plans import jobs, reports
from folio.plans.catalog import REPORTS
from folio.sources import tables as T
from folio.sources.schemas import HOTEL_SCHEMA


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_values_survive_csv(spark):
    rows = [("a,b", 'say "hi"', "back\\slash", "two\nlines"), (" padded ", "  ", "NULL", "é\r\n"), (None, "", None, None), ('\\"', "'", "#x", "N/A")]
    path = f"{folder()}/hotel_master.csv"
    T.write_csv(spark.createDataFrame(rows, HOTEL_SCHEMA), path)
    assert bag(T.read_raw(spark, path, HOTEL_SCHEMA).collect()) == bag([tuple(v or None for v in r) for r in rows])


def test_malformed_records_are_set_aside(spark):
    path = f"{folder()}/hotels.csv"
    # Deliberately broken records, one too short and one too long.
    with open(path, "w") as file:
        file.write("Hotel_ID,Municipality,Type,Price_Range\nA,b,c,d\nshort,x\nlong,1,2,3,4\n")
    out = folder()
    assert [r.Fields for r in jobs.csv_intake_job(spark, {"hotel_master": path}, out).collect()] == [["A", "b", "c", "d"]]
    assert sorted(r.Record for r in spark.read.parquet(f"{out}/malformed").collect()) == ["long,1,2,3,4", "short,x"]
    assert [r.Hotel_ID for r in T.read_raw(spark, path, HOTEL_SCHEMA).select("Hotel_ID").collect()] == ["A"]


def test_reports_run_on_csv_tables(spark, data_root):
    base, out = f"{data_root}/sf0.001", folder()
    for name in ("hotel_master", "bookings_raw", "transactions_raw"):
        T.write_csv(T.load_table(spark, base, name), f"{out}/{name}.csv")
    # Empty fields come back as NULL, which matters to no total of hotels' revenue but that of empty booking IDs.
    known = lambda folder: reports.join_loss_audit(spark, folder).filter("Hotel_ID = 'Unknown Hotel'").select("Lost_Rows").collect()
    assert reports.unknown_hotel_count(spark, out).collect() == reports.unknown_hotel_count(spark, base).collect()
    assert len(known(out)) == len(known(base)) == 1


def test_nightly_manifest_lists_empty_reports(spark, data_root):
    chosen = {"all": lambda s: s.hotels, "none": lambda s: s.hotels.filter("false")}
    got = jobs.nightly_reports_run(spark, f"{data_root}/sf0.001", folder(), chosen).collect()
    assert {r.Report: r.Rows for r in got} == {"all": T.hotels(spark, f"{data_root}/sf0.001").count(), "none": 0}


def test_nightly_run_exports_every_kind_of_report(spark, data_root):
    source, later = f"{data_root}/sf0.001", [
        "ip_booking_clusters", "pending_payments_aging", "status_mismatch_audit", "chargeback_lag",
        "blacklist_hits_by_day", "ip_payment_velocity", "booking_lead_time"]
    chosen = {name: REPORTS[name] for name in later}
    got = {r.Report: r.Rows for r in jobs.nightly_reports_run(spark, source, folder(), chosen).collect()}
    alone = {name: getattr(reports, "chargeback_lag_days" if name == "chargeback_lag" else name) for name in later}
    assert got == {name: report(spark, source).count() for name, report in alone.items()}
    bare = folder()
    for name in ("bookings_raw", "hotel_master", "transactions_raw"):
        T.load_table(spark, source, name).write.parquet(f"{bare}/{name}.parquet")
    got = {r.Report: r.Rows for r in jobs.nightly_reports_run(spark, bare, folder(), {k: chosen[k] for k in later[-2:]}).collect()}
    assert got == dict.fromkeys(later[-2:])
