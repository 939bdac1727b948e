"""Tests for persisted job outputs, idempotent reruns and crash recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when

from tablegate import register
from tablegate.plans import (
    archive,
    cleaning,
    deliveries,
    imports,
    linkage,
    raw_files,
    resends,
)
from tablegate.plans.linkage import Linker, accuracy_on_coded_lines
from tablegate.plans.monitoring import DailyHistory
from tablegate.sources.store import AppendOnlyTable, OverwriteTable
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
)


def test_rerun_overwrites_upload_findings(spark, odd, tmp_path):
    deliveries.validate_each(odd.upload_rows, odd.rulebook, str(tmp_path))
    rerun_df = deliveries.validate_each(
        odd.upload_rows.filter("upload_id > 16"), odd.rulebook, str(tmp_path)
    )
    assert_same_rows(
        OverwriteTable(spark, f"{tmp_path}/findings").read(), rerun_df.collect()
    )
    assert spark.read.json(f"{tmp_path}/findings").count() == rerun_df.count()
    verdicts_df = spark.read.json(f"{tmp_path}/verdicts")
    assert sorted(row.upload_id for row in verdicts_df.collect()) == [17, 18, 19]
    assert list(tmp_path.glob("findings/*/check_name=uniqueness/*.json"))


def test_normalize_stores_unparsed_coordinates_and_is_idempotent(spark, odd, tmp_path):
    normalized_df = deliveries.normalize(odd.upload_rows, f"{tmp_path}/first")
    unparsed_df = OverwriteTable(spark, f"{tmp_path}/first/unparsed").read()
    assert unparsed_df.count() == normalized_df.agg(F.sum("n_unparsed")).first()[0] > 0
    string_coords_df = normalized_df.withColumns(
        {name: col(name).cast("string") for name in register.COORDINATES}
    )
    rerun_df = deliveries.normalize(string_coords_df, f"{tmp_path}/second")
    assert_same_rows(
        rerun_df.drop("n_unparsed"), normalized_df.drop("n_unparsed").collect()
    )


def test_ingest_csv_reports_rejected_files_and_overlong_records(spark, odd, tmp_path):
    raw_files.ingest_csv(odd.csv_files, odd.rulebook.column_specs, str(tmp_path))
    assert_same_rows(
        OverwriteTable(spark, f"{tmp_path}/refused").read(),
        [(3, "a.txt"), (4, "a.csv.bak")],
    )
    invalid_df = (
        OverwriteTable(spark, f"{tmp_path}/records")
        .read()
        .filter("outcome = 'quarantined'")
    )
    expected = [(7, 3, "12;a;1;2;3"), (8, 2, "1\t2\t3\t")]
    assert_same_rows(
        invalid_df.select("file_id", "record_no", "overlong_record"), expected
    )


def test_unreadable_workbooks_are_reported_with_reasons(spark, odd, tmp_path):
    raw_files.ingest_workbooks(odd.workbooks, odd.rulebook.column_specs, str(tmp_path))
    reasons = dict(OverwriteTable(spark, f"{tmp_path}/unreadable").read().collect())
    errors = [
        "row 1",
        "no sheet 'Units'",
        ".xlsx",
        "BadZip",
        "ExpatError",
        "row 1",
        "BadZip",
    ]
    assert len(reasons) == 7 and all(
        error in reasons[n] for n, error in enumerate(errors, 2)
    )


def test_quarantined_and_accepted_rows_reconcile_with_input(spark, odd, tmp_path):
    for _ in range(2):
        cleaning.quarantine(odd.facilities, odd.rulebook, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored_df.select(odd.facilities.columns), odd.facilities.collect())
    assert {path.name for path in tmp_path.glob("*/outcome=*")} == {
        "outcome=accepted",
        "outcome=quarantined",
    }


def test_dropped_duplicates_reference_survivor_with_same_code(odd, tmp_path):
    rows = cleaning.deduplicate(odd.facilities, str(tmp_path)).collect()
    survivor_codes = {row.row_id: row.code_key for row in rows if row.outcome == "kept"}
    assert len(survivor_codes) < len(rows) == odd.facilities.count()
    assert all(survivor_codes[row.survivor_id] == row.code_key for row in rows)


def test_unreadable_reports_are_quarantined(spark, odd, tmp_path):
    archive.load_findings(odd.run_reports, str(tmp_path))
    archive.merge_reports(odd.run_reports, str(tmp_path))
    expected = list(zip([*odd_tables.BROKEN_REPORTS, "{"]))
    assert_same_rows(
        OverwriteTable(spark, f"{tmp_path}/quarantine").read().select("report_json"),
        expected,
    )
    merged_df = OverwriteTable(spark, f"{tmp_path}/reports").read()
    assert_same_rows(
        merged_df.filter("outcome = 'quarantined'").select("report_json"), expected
    )


def test_repeated_import_appends_only_new_files(spark, odd, odd_dir, tmp_path):
    for lines_df in (
        odd.upload_rows.filter("upload_id = 17"),
        odd.upload_rows,
        odd.upload_rows,
    ):
        decisions_df = imports.import_passing_uploads(
            odd.uploads, lines_df, odd.rulebook, str(tmp_path)
        )
    assert_matches_sql(decisions_df, connect_duckdb(odd_dir), "gated_import")
    production_df = AppendOnlyTable(spark, f"{tmp_path}/production").read()
    assert production_df.filter("upload_id = 17").count() == 2


def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, odd, odd_dir, tmp_path
):
    is_recent = expr("edited_at >= received_at").eqNullSafe(True)
    imports.MergedRegister(spark, str(tmp_path)).start_from(odd.facilities)
    for batch_id, batch_filter in ((1, is_recent), (1, is_recent), (2, ~is_recent)):
        merged = imports.MergedRegister(spark, str(tmp_path))
        merged.merge(odd.upload_rows.filter(batch_filter), batch_id)
    columns = (
        "code_key outcome upload_id line_no unit_name state_code phone lat lon".split()
    )
    assert_matches_sql(
        merged.publish().select(columns), connect_duckdb(odd_dir), "upsert_register"
    )


def test_daily_history_resumes_after_crash(spark, odd, odd_dir, tmp_path, monkeypatch):
    def open_history():
        return DailyHistory(spark, str(tmp_path), odd.rulebook)

    def fail_append(df):
        raise OSError("stopped between storing the codes and the results")

    first_days = open_history().catch_up(odd.upload_rows, max_days=1)
    failing_history = open_history()
    monkeypatch.setattr(failing_history._results, "append", fail_append)
    with pytest.raises(OSError):
        failing_history.catch_up(odd.upload_rows)
    assert open_history().done_days() == first_days
    assert min(open_history().catch_up(odd.upload_rows)) > first_days[0]
    assert open_history().catch_up(odd.upload_rows) == []
    assert_matches_sql(
        open_history().read(), connect_duckdb(odd_dir), "resume_daily_validation"
    )


@pytest.mark.parametrize("n_copies", [0, 5_000])
def test_linker_works_without_codes_and_tolerates_duplicates(
    spark, small_dir, n_copies
):
    prior_df, current_df, lines_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("facilities_prior", "facilities", "upload_rows")
    )
    new_ids = expr(f"explode(slice(sequence(-1L, -5000L), 1, {n_copies}))")
    duplicates_df = (
        current_df.dropna().orderBy("row_id").limit(1).withColumn("row_id", new_ids)
    )
    prior_df = prior_df.unionByName(duplicates_df.drop("address"))
    current_df = current_df.unionByName(duplicates_df)
    linker = Linker.train(prior_df.drop("unit_code"), current_df.drop("unit_code"))
    records_df = register.with_parsed_coordinates(lines_df.drop("unit_code").distinct())
    links_df = linker.link(records_df, register.LINE_KEY)
    accuracy = accuracy_on_coded_lines(links_df, lines_df, current_df).first()
    assert (
        accuracy.n_known > 100
        and accuracy.right_share > 0.9
        and accuracy.wrong_share < 0.05
    )
    assert linker.weights["name"][-1] > linker.weights["name"][1]


def make_register_df(spark, template_df, rows: list[dict]):
    values = [[row.get(name) for name in template_df.columns] for row in rows]
    return create_df(spark, values, template_df.schema.toDDL())


@pytest.mark.parametrize("crowded_holders", [1, 20])
def test_linker_picks_best_candidate_when_all_blocking_keys_match(
    spark, small_dir, odd, tmp_path, monkeypatch, crowded_holders
):
    monkeypatch.setattr(linkage, "CROWDED_HOLDERS", crowded_holders)
    # These near-duplicate facilities are synthetic.
    base = {"unit_name": "Posto Gêmeo", "town": "Duplas", "lat": -9.25, "lon": -45.25}
    first = base | {
        "row_id": -2,
        "unit_code": "0000001",
        "services": "a",
        "source_path": "a.pdf",
    }
    second = base | {
        "row_id": -1,
        "unit_code": "0000002",
        "services": "b",
        "source_path": "b.pdf",
    }
    candidates_df = make_register_df(spark, odd.facilities, [first, second])
    current_df = spark.read.parquet(f"{small_dir}/facilities.parquet").union(
        candidates_df
    )
    prior_df = spark.read.parquet(f"{small_dir}/facilities_prior.parquet").union(
        candidates_df.drop("address")
    )
    line = second | {
        "upload_id": 1,
        "line_no": 1,
        "lat": "-9.25",
        "lon": "-45.25",
        "phone": "1",
    }
    lines_df = make_register_df(spark, odd.upload_rows, [line])
    assert (
        linkage.link_lines(lines_df, prior_df, current_df, str(tmp_path))
        .first()
        .matched_row_id
        == -1
    )
    accuracy_df = spark.read.json(f"{tmp_path}/accuracy").drop("tablegate_write")
    assert_same_rows(accuracy_df, [(1, 1.0, 0.0)])


def test_rows_and_lines_without_valid_code_are_quarantined(spark, odd, tmp_path):
    release = [{"row_id": 1, "unit_code": "1234567"}, {"row_id": 2, "unit_code": "123"}]
    lines = [
        {"upload_id": 5, "line_no": 1, "unit_code": "7654321"},
        {"upload_id": 5, "line_no": 2},
    ]
    merged = imports.MergedRegister(spark, str(tmp_path))
    merged.start_from(make_register_df(spark, odd.facilities, release))
    merged.merge(make_register_df(spark, odd.upload_rows, lines * 2))
    stored_df = spark.read.parquet(f"{tmp_path}/set_aside").select(
        "row_id", "line_no", "unit_code"
    )
    assert_same_rows(stored_df, [(2, None, "123"), (None, 2, None)])


def test_upload_fingerprints_are_stored(spark, odd, tmp_path):
    towns_by_upload = {1: "ab", 2: "ba", 3: "a"}
    lines = [
        {"upload_id": upload_id, "line_no": line_no, "town": town}
        for upload_id, towns in towns_by_upload.items()
        for line_no, town in enumerate(towns)
    ]
    resends.fingerprint_uploads(
        make_register_df(spark, odd.upload_rows, lines), str(tmp_path)
    )
    original, reordered, subset = (
        spark.read.parquet(str(tmp_path)).orderBy("upload_id").collect()
    )
    assert (original.n_rows, reordered.n_rows, subset.n_rows) == (2, 2, 1)
    assert original.digest == reordered.digest != subset.digest


def test_state_prediction_agreement_on_new_rows_is_stored(spark, odd, tmp_path):
    def make_release(*rows):
        records = [
            dict(zip(("row_id", "state_code", "lat"), row), lon=-50.5) for row in rows
        ]
        return make_register_df(spark, odd.facilities, records)

    prior_rows = (1, "AA", -2.5), (2, "NA", -30.5)
    new_rows = (3, "AA", -2.5), (4, "NA", -30.5), (5, "NA", -30.5), (6, "NA", -2.5)
    cleaning.predict_states_by_location(
        make_release(*prior_rows),
        make_release(*prior_rows, *new_rows),
        odd.rulebook,
        str(tmp_path),
    )
    assert_same_rows(
        spark.read.json(str(tmp_path)).select("n_new_rows", "agreement"), [(4, 0.75)]
    )


def test_verify_resends_hashes_only_resends_and_originals(
    spark, odd, odd_dir, monkeypatch
):
    resend_pairs = (
        odd.uploads.filter("resend_of IS NOT NULL")
        .select("upload_id", "resend_of")
        .collect()
    )
    in_resend_pair = col("upload_id").isin(
        [upload_id for pair in resend_pairs for upload_id in pair]
    )
    row_digest = resends.fingerprints.row_digest

    def guarded_row_digest(fields):
        return when(in_resend_pair, row_digest(fields)).otherwise(
            raise_error("hashed in vain")
        )

    monkeypatch.setattr(resends.fingerprints, "row_digest", guarded_row_digest)
    result_df = resends.verify_resends(odd.upload_rows, odd.uploads)
    assert_matches_sql(result_df, connect_duckdb(odd_dir), "verify_resent_uploads")
