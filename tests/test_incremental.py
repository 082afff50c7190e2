"""Batch merges and streams end equal to a recomputation over all lines.

The lines are made up for the test: one invoice is split across two load
days, a return arrives later than its sale, and one line is a late arrival.
"""

import datetime as dt
import glob
import shutil

import pytest
from compare import diff
from patronage.operators import cleaning, features, models
from patronage.operators.upsert import CustomerTotalsLog, log_load_days, upsert_by_load_day
from patronage.plans import jobs
from patronage.sources.store import SchemaMismatch, TableStore, store_for
from patronage.streaming import lines as stream_lines

SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
          "invoice_date timestamp_ntz, price double, customer_id bigint, country string, "
          "loaded_at timestamp_ntz")

T = dt.datetime.fromisoformat
ROWS = [
    ("1", "A", "x", 2, T("2023-11-01 10:00"), 3.0, 7, "K", T("2023-11-01 10:05")),
    ("1", "B", "x", 1, T("2023-11-01 10:00"), 4.0, 7, "K", T("2023-11-02 09:00")),
    ("2", "A", "x", 5, T("2023-06-01 10:00"), 1.5, 7, "K", T("2023-11-03 09:00")),
    ("C3", "A", "x", -1, T("2023-11-02 10:00"), 3.0, 7, "K", T("2023-11-03 09:00")),
    ("4", "A", "x", 1, T("2023-11-02 12:00"), 9.0, 8, "K", T("2023-11-02 12:01")),
    ("C5", "A", "x", -2, T("2023-11-02 12:00"), 9.0, 9, "K", T("2023-11-02 12:01")),
    ("6", "POST", "x", 1, T("2023-11-02 12:00"), 9.0, 8, "K", T("2023-11-02 12:01")),
    ("7", "A", "x", 1, T("2023-11-02 12:00"), 2.0, None, "K", T("2023-11-02 12:01")),
]


def _expected(spark):
    clean = cleaning.clean_lines(spark.createDataFrame(ROWS, SCHEMA))
    totals = features.customer_totals(features.invoice_totals(clean)).filter("n_orders > 0")
    return totals.select(*[c for c in features.TOTAL_COLUMNS]).collect()


def test_day_batches_equal_recomputation_and_remerge_is_noop(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path)), "totals")
    assert log.merge(lines.filter("loaded_at < '2023-11-02'"), "2023-11-01")
    assert not log.merge(lines.filter("loaded_at < '2023-11-02'"), "2023-11-01")
    got = upsert_by_load_day(log, lines).collect()
    assert diff(got, _expected(spark)) == []
    assert set(log.merged_batches()) == {"2023-11-01", "2023-11-02", "2023-11-03"}
    assert diff(upsert_by_load_day(log, lines).collect(), got) == []
    row = {r["customer_id"]: r for r in got}[7]
    assert row["n_orders"] == 2 and row["return_qty"] == 1


def _stage(spark, folder):
    """Write the lines as one file per load day, in arrival order."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    for i, day in enumerate(["2023-11-01", "2023-11-02", "2023-11-03"]):
        part = df.filter(f"cast(loaded_at as date) = '{day}'")
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = glob.glob(f"{folder}/tmp{i}/part-*.parquet")[0]
        shutil.copy(src, f"{folder}/lines-{i}.parquet")


def test_streams_equal_batch_results(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(spark, str(src))
    store = TableStore(spark, str(tmp_path / "store"))
    stream = stream_lines.line_stream(spark, str(src), "lines-*.parquet", max_files_per_trigger=1)
    log = CustomerTotalsLog(spark, store, "stream_totals")
    got = stream_lines.customer_totals_stream(stream, log, str(tmp_path / "ck1")).collect()
    assert diff(got, _expected(spark)) == []
    assert len(log.merged_batches()) == 3
    # A rerun from the same checkpoint finds no new files and adds nothing.
    again = stream_lines.customer_totals_stream(
        stream_lines.line_stream(spark, str(src), "lines-*.parquet", 1), log, str(tmp_path / "ck1"))
    assert diff(again.collect(), got) == []

    stream_lines.clean_line_stream(
        stream_lines.line_stream(spark, str(src), "lines-*.parquet", 1),
        str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "ck2"))
    kept = spark.read.parquet(str(tmp_path / "clean"))
    dropped = spark.read.parquet(str(tmp_path / "quarantine"))
    assert kept.count() + dropped.count() == len(ROWS)
    assert sorted(r["status"] for r in dropped.collect()) == ["admin_code", "anonymous"]

    cohort_state = stream_lines.cohort_activity_state(spark, store)
    cohorts = stream_lines.cohort_activity_stream(
        stream_lines.line_stream(spark, str(src), "lines-*.parquet", 1), cohort_state,
        str(tmp_path / "ck3")).collect()
    # The late June line moves customer 7 into the June cohort.
    assert ("2023-06", 5, 1) in [(r["cohort_month"], r["month_number"], r["customers"]) for r in cohorts]

    hourly_state = stream_lines.hourly_sales_state(spark, store)
    hourly = stream_lines.hourly_sales_stream(
        stream_lines.line_stream(spark, str(src), "lines-*.parquet", 1), hourly_state,
        str(tmp_path / "ck4")).collect()
    by_hour = {r["window_start"].isoformat(): r for r in hourly}
    assert by_hour["2023-11-01T10:00:00"]["sale_lines"] == 2
    assert by_hour["2023-11-01T10:00:00"]["invoices"] == 1


def test_a_day_that_grows_is_corrected(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path)), "totals")
    upsert_by_load_day(log, lines.filter("loaded_at < '2023-11-02 11:00'"))
    assert diff(upsert_by_load_day(log, lines).collect(), _expected(spark)) == []


def test_a_commit_cut_short_is_merged_again(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path)), "totals")
    upsert_by_load_day(log, lines.filter("loaded_at < '2023-11-02'"))
    left = next(tmp_path.glob("totals/*/log")) / "v99999999999999999999-leftover"
    (left / "invoices").mkdir(parents=True)  # a version without its marker
    (left / "batches").mkdir()
    assert diff(upsert_by_load_day(log, lines).collect(), _expected(spark)) == []


def test_streaming_jobs_read_a_folder_of_part_files(spark, sf0001, tmp_path, fresh_store):
    table = spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "parts" / "invoice_lines.parquet"))
    for job in (jobs.streaming_customer_rfm, jobs.streaming_clean_lines, jobs.streaming_hourly_sales,
                jobs.streaming_cohort_activity):
        single = job(spark, sf0001).collect()
        assert single and diff(job(spark, str(tmp_path / "parts")).collect(), single) == [], job.__name__
    (tmp_path / "empty" / "invoice_lines.parquet").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        jobs.streaming_clean_lines(spark, str(tmp_path / "empty"))


def test_a_stored_table_of_another_schema_fails_the_step(spark, sf0001, fresh_store):
    store = store_for(spark, sf0001)
    store.write("customer_features", spark.range(3))
    for job in (jobs.profile_from_stored_features, jobs.playbook_from_stored_profile):
        with pytest.raises(SchemaMismatch):
            job(spark, sf0001)
    assert not store.exists("segment_profile") and not store.exists("retention_playbook")


def test_churn_scores_ignore_lines_from_the_cutoff_on(spark, sf0001):
    clean = cleaning.clean_lines(spark.read.parquet(f"{sf0001}/invoice_lines.parquet"))
    scores = lambda lines: sorted(
        (r[0], round(r[1], 9)) for r in models.churn_propensity(lines, jobs.CHURN_CUTOFF).collect())
    before = clean.filter(f"invoice_date < '{jobs.CHURN_CUTOFF}'")
    assert scores(clean) == scores(before)


def _base_rows(log):
    return sorted(map(str, log.invoices().drop("last_batch").collect()))


def test_folded_days_stay_exact_however_they_are_grouped(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    whole = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path / "a")), "base")
    upsert_by_load_day(whole, lines)
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path / "b")), "base")
    for until in ("2023-11-02", "2023-11-02 11:00", "2023-11-05", "2023-11-05"):  # the second joins lines to a folded day
        log_load_days(log, lines.filter(f"loaded_at < '{until}'"))
        log.fold()
        assert log._waiting() == []
    assert _base_rows(log) == _base_rows(whole)
    assert diff(log.publish().collect(), _expected(spark)) == []
    split = {r.invoice: r for r in log.invoices().collect()}["1"]
    assert (split.lines, split.quantity, float(split.revenue), split.is_promo, split.last_batch) == (2, 3, 10.0, True, "2023-11-02")


def test_a_merge_after_folding_reads_only_new_days(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path)), "base")
    log_load_days(log, lines.filter("loaded_at < '2023-11-03'"))
    log.fold()
    shutil.rmtree(next(tmp_path.glob("base/*/log")))  # the log is no longer needed
    log_load_days(log, lines.filter("loaded_at >= '2023-11-03'"))
    assert len(log._waiting()) == 1
    left = next(tmp_path.glob("base/*/base")) / "v99999999999999999999-leftover"
    (left / "invoices").mkdir(parents=True)  # a fold that was stopped before its marker
    assert diff(log.publish().collect(), _expected(spark)) == []
    log.fold()
    assert diff(log.compute().collect(), _expected(spark)) == []


def test_a_day_with_other_lines_of_the_same_number_is_corrected(spark, tmp_path):
    log = CustomerTotalsLog(spark, TableStore(spark, str(tmp_path)), "base")
    wrong = [(*r[:6], 8 if r[0] == "1" else r[6], *r[7:]) for r in ROWS]
    upsert_by_load_day(log, spark.createDataFrame(wrong, SCHEMA))
    log.fold()
    assert diff(upsert_by_load_day(log, spark.createDataFrame(ROWS, SCHEMA)).collect(), _expected(spark)) == []


def test_a_stream_that_starts_anew_gives_complete_results(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    _stage(spark, str(src))
    store = TableStore(spark, str(tmp_path / "store"))
    stream = lambda: stream_lines.line_stream(spark, str(src), "lines-*.parquet", 1)
    first = None
    for checkpoint in ("one", "two"):  # the second has no checkpoint, but the same store
        got = [sorted(map(str, x.collect())) for x in (
            stream_lines.customer_totals_stream(stream(), CustomerTotalsLog(spark, store, "t"), f"{tmp_path}/{checkpoint}/a"),
            stream_lines.hourly_sales_stream(stream(), stream_lines.hourly_sales_state(spark, store), f"{tmp_path}/{checkpoint}/b"),
            stream_lines.cohort_activity_stream(stream(), stream_lines.cohort_activity_state(spark, store), f"{tmp_path}/{checkpoint}/c"))]
        first = first or got
        assert got == first


def test_lapse_alerts_are_raised_once_and_withdrawn_by_late_lines(spark, tmp_path):
    sale = lambda customer, day: (str(day), "A", "x", 1, T("2023-01-01 10:00") + dt.timedelta(days=day), 1.0, customer, "K", None)
    state = stream_lines.lapse_alert_state(spark, TableStore(spark, str(tmp_path)))
    batches = [[sale(1, 0), sale(2, 0), sale(3, 0)], [sale(2, 90)], [sale(2, 91), sale(2, 91)], [sale(3, 50), sale(1, 200)]]
    for k, rows in enumerate([*batches, batches[3]]):
        stream_lines.merge_lapse_batch(state, spark.createDataFrame(rows, SCHEMA), f"b{min(k, 3)}")
    events = sorted((r.batch_key, r.customer_id, r.last_purchase.timetuple().tm_yday - 1, r.event) for r in state.part("events").collect())
    assert events == [("b2", 1, 0, "raised"), ("b2", 3, 0, "raised"), ("b3", 2, 91, "raised"), ("b3", 3, 0, "withdrawn"),
                      ("b3", 3, 50, "raised")]
    alerts = {(r.customer_id, r.last_purchase.timetuple().tm_yday - 1): r for r in state.part("alerts").collect()}
    assert set(alerts) == {(1, 0), (2, 91), (3, 50)}
    assert alerts[1, 0].returned_at == sale(1, 200)[4] and alerts[2, 91].returned_at is None
    other = stream_lines.lapse_alert_state(spark, TableStore(spark, str(tmp_path / "other")))
    stream_lines.merge_lapse_batch(other, spark.createDataFrame(sum(batches[::-1], []), SCHEMA), "all")
    assert sorted(other.part("alerts").collect()) == sorted(state.part("alerts").collect())
