"""Tests for the file readers and the tables that jobs write to."""

import csv
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tablegate import Dataset, Suite
from tablegate.kernels.csv_lines import LineBatch
from tablegate.operators import skew
from tablegate.plans.raw_files import validate_workbooks
from tablegate.plans.release import open_release
from tablegate.sources import csv_file, files
from tablegate.sources.csv_text import parse_csv_records, read_csv_files
from tablegate.sources.splits import repartition_if_needed
from tablegate.sources.store import AppendOnlyTable, UpsertTable, OverwriteTable
from tablegate.sources.tables import ReadOptions, read_table
from tablegate.sources.workbooks import read_workbook_files, parse_sheet_records
from tablegate.sources.workspace import get_output_dir, get_shared_dir, stage
from tests.support import assert_same_rows, create_df, get_physical_plan
from tests.workbooks import make_workbook


class TestReading:
    def test_csv_keeps_codes_as_strings_and_assigns_row_ids(self, spark, tmp_path):
        path = tmp_path / "a b%.CSV"
        path.write_bytes(
            'code;lat;lon;name\n007;1.5;2,5;"São ""A"";\nB"\n008;;3;\n'.encode(
                "latin-1"
            )
        )
        options = ReadOptions(delimiter=";", encoding="ISO-8859-1")
        df = read_table(spark, str(path), options, numeric_columns=["lat", "lon"])
        assert_same_rows(
            df, [("007", 1.5, "2,5", 'São "A";\nB', 0), ("008", None, "3", None, 1)]
        )

    def test_csv_and_parquet_releases_have_same_findings(
        self, spark, small_dir, rulebook, tmp_path
    ):
        # CSV cannot distinguish empty strings from nulls.
        df = spark.read.parquet(f"{small_dir}/facilities.parquet").replace("", None)
        no_trim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.repartition(3).write.csv(
            f"{tmp_path}/parts.csv", header=True, escape='"', **no_trim_options
        )
        suite = Suite(rulebook)
        csv_release = open_release(spark, f"{tmp_path}/parts.csv", rulebook)
        assert_same_rows(suite.run(csv_release), suite.run(Dataset(df)))

    @pytest.mark.parametrize("sheet", ["units", 1])
    def test_reads_sheet_by_name_or_index(self, spark, tmp_path, sheet):
        (tmp_path / "a.xlsx").write_bytes(make_workbook())
        df = read_table(
            spark, f"{tmp_path}/a.xlsx", ReadOptions(sheet=sheet), ["Latitude"]
        )
        assert df.columns == ["unit_code", "Latitude", "town", "row_id"]
        populated_rows = [
            ("0012345", -10.5, "São &\r Co_x0041_", 0),
            ("12", None, None, 2),
        ]
        blank_rows = [
            (None, None, None, 1),
            (None, None, " \n", 3),
            (None, None, None, 4),
        ]
        assert_same_rows(df, populated_rows + blank_rows)

    def test_shared_strings_are_resolved_by_relationship_and_unescaped(
        self, spark, tmp_path
    ):
        strings_xml = (
            "<si><t>name</t></si><si><t>a_x2013_b _xD83D__xde91_ _xD83D_ _x20_</t></si>"
        )
        rows_xml = "".join(
            f'<row><c t="s"><v>{index}</v></c><c t="s"/></row>' for index in (0, 1)
        )
        (tmp_path / "a.xlsx").write_bytes(
            make_workbook(rows_xml, strings_xml, strings_part="texts/all.xml")
        )
        expected = [("a\u2013b \U0001f691 _xD83D_ _x20_", 0)]
        assert_same_rows(
            read_table(spark, f"{tmp_path}/a.xlsx", ReadOptions(sheet=1)), expected
        )

    def test_reports_error_for_sheet_that_would_lose_data(self, spark):
        # These sheets are intentionally malformed.
        cases = [
            ('<row><c t="s"><v>99</v></c></row>', "does not exist"),
            ('<row r="1048577"><c><v>1</v></c></row>', "lies beyond"),
            ('<row r="99999999999"><c><v>1</v></c></row>', "lies beyond"),
            ('<row><c r="XFE2"><v>1</v></c></row>', "lies beyond"),
            ('<row><c r="AAAA2"><v>1</v></c></row>', "lies beyond"),
        ]
        header = '<row><c t="s"><v>0</v></c></row>'
        workbooks = [(reason, make_workbook(header + row)) for row, reason in cases]
        parsed_df = parse_sheet_records(
            create_df(spark, workbooks, "reason string, content binary"), "reason", 1
        )
        assert [row.reason in row.error for row in parsed_df.collect()] == [True] * len(
            cases
        )

    @pytest.mark.parametrize(
        ("split_bytes", "broadcast_bytes"), [(2**27, 2**20), (9_000, 0)]
    )
    def test_parquet_row_ids_follow_file_order(
        self, spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
    ):
        (table_dir := tmp_path / "release.parquet").mkdir()
        bounds = {
            "a b": (0, 10),
            "a!": (10, 5_010),
            "a+": (5_010, 5_010),
            "b": (5_010, 5_310),
        }
        for name, (start, stop) in bounds.items():
            table = pa.table({"place": pa.array(range(start, stop), pa.int64())})
            pq.write_table(table, table_dir / f"{name}.parquet", row_group_size=700)
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            df = read_table(spark, str(table_dir))
            assert df.columns == ["place", "row_id"]
            assert_same_rows(df, [(position, position) for position in range(5_310)])
            assert_same_rows(df.filter("place = 4000"), [(4_000, 4_000)])
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    def test_rejects_missing_unsupported_or_corrupt_files(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_table(spark, f"{tmp_path}/absent.csv")
        for name, reason in (("a.txt", "not .parquet"), ("a.xlsx", "BadZipFile")):
            (tmp_path / name).write_text("a\n1\n")
            with pytest.raises(ValueError, match=reason):
                read_table(spark, f"{tmp_path}/{name}")

    def test_reads_directory_of_csv_files(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("x,y\n1,2\n")
        (tmp_path / "b.csv").write_text("y\n3\n")
        records_df = parse_csv_records(
            read_csv_files(spark, str(tmp_path)), ["x", "y"], []
        )
        assert_same_rows(
            records_df.filter("record_no > 0").select("x", "y"),
            [("1", "2"), (None, "3")],
        )

    def test_corrupt_workbook_does_not_block_other_workbooks(
        self, spark, tmp_path, rulebook
    ):
        (tmp_path / "good.xlsx").write_bytes(make_workbook())
        (tmp_path / "cut.xlsx").write_bytes(make_workbook()[:200])
        workbooks_df = read_workbook_files(spark, str(tmp_path), "units")
        suite = Suite(rulebook).only("schema", "constraints")
        findings_df = validate_workbooks(workbooks_df, suite, f"{tmp_path}/results")
        file_findings = findings_df.join(workbooks_df, "file_id").collect()
        counts = {
            (f.file_name.rpartition("/")[2], f.rule_name): f.n for f in file_findings
        }
        assert [rule for name, rule in counts if name == "cut.xlsx"] == ["unreadable"]
        assert (
            counts["good.xlsx", "found_by_alias:lat"]
            == counts["good.xlsx", "code_format"]
            == 1
        )
        assert counts["good.xlsx", "missing_lat"] == 4

    def test_detects_duplicate_keys_across_entire_large_workbook(
        self, spark, tmp_path, rulebook
    ):
        codes = (
            1_000_001 if line == 5_999 else 1_000_000 + line for line in range(1, 6_001)
        )
        rows_xml = "".join(f"<row><c><v>{code}</v></c></row>" for code in codes)
        (tmp_path / "long.xlsx").write_bytes(
            make_workbook('<row><c t="s"><v>0</v></c></row>' + rows_xml)
        )
        workbooks_df = read_workbook_files(spark, str(tmp_path), "units")
        suite = Suite(rulebook).only("uniqueness")
        findings_df = validate_workbooks(workbooks_df, suite, f"{tmp_path}/results")
        assert_same_rows(
            findings_df.select("rule_name", "n", "exit_code"), [("key_repeated", 2, 2)]
        )

    def test_skips_repartition_when_input_has_enough_partitions(self, spark, tmp_path):
        df = spark.range(100_000).select(xxhash64("id").alias("id"))
        df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{tmp_path}/many"
        )
        partitioned_df = spark.read.parquet(f"{tmp_path}/many")
        assert repartition_if_needed(partitioned_df, "id") is partitioned_df


class TestCsvInSplits:
    @pytest.fixture(params=[500, 2**27], autouse=True)
    def split_bytes(self, request, spark):
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
        yield request.param
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    @pytest.mark.parametrize(
        ("delimiter", "line_end", "written_as", "encoding"),
        [(",", "\n", "utf-8-sig", "UTF-8"), ("|", "\r\n", "utf-16", "UTF-16")],
    )
    def test_rows_and_ids_are_independent_of_split_size(
        self, spark, tmp_path, delimiter, line_end, written_as, encoding
    ):
        cells = [
            None,
            "a",
            " é ",
            "#",
            '"',
            '"\n"',
            "a,|b",
            "\n\r\n",
            'x\n"y"\n,z',
            "long\n" * 250,
        ]
        rng = random.Random(2)
        rows = [rng.choices(cells, [40] * 9 + [1], k=3) for _ in range(400)]
        with (tmp_path / "a.csv").open("w", encoding=written_as, newline="") as file:
            writer = csv.writer(file, delimiter=delimiter, lineterminator=line_end)
            writer.writerows([["t\nwo", "one", "th.ree"], *rows[:9], []])
            file.write(f'pipe{delimiter}5"{line_end}')
            writer.writerows(rows[9:])
        rows.insert(9, ["pipe", '5"', None])
        options = ReadOptions(delimiter=delimiter, encoding=encoding)
        df = read_table(spark, f"{tmp_path}/a.csv", options)
        assert df.columns == ["t\nwo", "one", "th.ree", "row_id"]
        assert_same_rows(df, [(*row, row_id) for row_id, row in enumerate(rows)])

    def test_skips_header_of_each_file_in_directory(self, spark, tmp_path):
        (tmp_path / "a.csv").mkdir()
        for file_no in (1, 2):
            (tmp_path / "a.csv" / f"{file_no}.csv").write_text(
                f'no,text\n{file_no},"x\ny"\n'
            )
        expected = [("1", "x\ny", 0), ("2", "x\ny", 1)]
        assert_same_rows(read_table(spark, f"{tmp_path}/a.csv"), expected)

    def test_header_can_span_splits_and_follow_empty_lines_and_files(
        self, spark, tmp_path
    ):
        (table_dir := tmp_path / "a.csv").mkdir()
        column_name = "long\n" * 300
        for file_no, text in enumerate(
            ["\n\r\n", "\n" * 900 + f'"{column_name}",b\n1,2\n3']
        ):
            (table_dir / f"{file_no}.csv").write_text(text)
        df = read_table(spark, str(table_dir))
        assert df.columns == [column_name, "b", "row_id"]
        assert_same_rows(df, [("1", "2", 0), ("3", None, 1)])
        (table_dir / "other.csv").write_text("a,b\n")
        with pytest.raises(ValueError, match="differing headers"):
            read_table(spark, str(table_dir))

    def test_stages_rows_once_and_shuffles_only_records_spanning_splits(
        self, spark, tmp_path, monkeypatch, split_bytes
    ):
        def stage_spy(df):
            staged.append(("Exchange" in get_physical_plan(df), result := stage(df)))
            return result

        staged = []
        text = "no,text\n" + "".join(f'{n},"x\ny"\n' for n in range(1_000))
        (tmp_path / "a.csv").write_text(text)
        monkeypatch.setattr(csv_file, "stage", stage_spy)
        assert read_table(spark, f"{tmp_path}/a.csv").count() == 1_000
        assert [is_shuffled for is_shuffled, _ in staged] in ([False], [False, True])
        assert sum(df.count() for _, df in staged[1:]) <= len(text) // split_bytes


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(text=st.text('",a\n', max_size=30), cut=st.integers(0, 8))
def test_record_boundaries_match_python_csv_reader(text, cut):
    reader = csv.reader(io.StringIO(text))
    lines = text.split("\n")
    expected = []
    while (start := reader.line_num) < len(lines) and (
        record := next(reader, None)
    ) is not None:
        expected += [start] * bool(record)
    in_quotes, start_flags = False, []
    for batch in filter(None, (lines[:cut], lines[cut:])):
        batch_flags, _, in_quotes = LineBatch(pa.array(batch), ",").follow(in_quotes)
        start_flags += list(batch_flags)
    assert [
        line_no for line_no, is_start in enumerate(start_flags) if is_start
    ] == expected


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        # These files are intentionally malformed.
        (
            "a,b\n1,2\n3,4,LOST\n",
            "1 records have more fields than the header, first record 1",
        ),
        ('a,b\n1,"2\n3,4\n', "never closed"),
        ("\n", "no header"),
    ],
)
def test_rejects_csv_that_would_lose_data(spark, tmp_path, text, reason):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(ValueError, match=reason):
        read_table(spark, f"{tmp_path}/a.csv")


class TestStore:
    def test_failed_or_rejected_write_keeps_last_committed_version(
        self, spark, tmp_path
    ):
        def failing_audit(staged_df):
            raise ValueError(f"{staged_df.count()} rows")

        table = OverwriteTable(spark, str(tmp_path))
        table.replace(spark.range(5))
        table.replace(spark.range(2))
        with pytest.raises(Exception, match="on purpose"):
            table.replace(
                spark.range(9).selectExpr(
                    "if(id < 8, id, raise_error('on purpose')) AS id"
                )
            )
        with pytest.raises(ValueError, match="7 rows"):
            table.replace(spark.range(7), audit=failing_audit)
        assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), [(0,), (1,)])
        assert_same_rows(table.read(), [(0,), (1,)])

    def test_recovers_write_interrupted_after_commit_marker(
        self, spark, tmp_path, monkeypatch
    ):
        def failing_publish(dirs):
            raise OSError("stopped before the moves")

        failing_table = OverwriteTable(spark, str(tmp_path))
        failing_table.replace(spark.range(5))
        monkeypatch.setattr(failing_table, "_publish", failing_publish)
        with pytest.raises(OSError):
            failing_table.replace(spark.range(2))
        assert spark.read.parquet(str(tmp_path)).count() == 5
        assert OverwriteTable(spark, str(tmp_path)).read().count() == 2
        assert spark.read.parquet(str(tmp_path)).count() == 2

    def test_append_is_idempotent_per_batch_id(self, spark, tmp_path):
        table = AppendOnlyTable(spark, str(tmp_path), partition_by=["part"])
        for batch_id, num_rows in ((0, 2), (0, 2), (1, 0), (2, 1)):
            table.append(
                spark.range(num_rows).selectExpr("'007' AS part", "id"), batch_id
            )
        assert_same_rows(table.read(), [("007", 0), ("007", 1), ("007", 0)])

    def test_upserts_before_and_after_compaction(self, spark, tmp_path):
        table = UpsertTable(spark, str(tmp_path), ["k"], ["age"], compact_every=2)
        batches = [
            [("a", 5, "first"), ("b", None, "first")],
            [("a", 4, "stale")],
            [("b", None, "later")],
        ]
        for batch_id in (0, 1, 2, 1):
            table.upsert(
                create_df(spark, batches[batch_id], "k string, age int, v string"),
                batch_id,
            )
        assert_same_rows(table.read(), [("a", 5, "first"), ("b", None, "later")])
        table.compact()
        assert_same_rows(
            table.read(create_df(spark, [("b",)], "k string")), [("b", None, "later")]
        )

    def test_write_text_does_not_overwrite_existing_file(self, spark, tmp_path):
        files.write_text(spark, f"{tmp_path}/new/a.txt", "é")
        with pytest.raises(FileExistsError):
            files.write_text(spark, f"{tmp_path}/new/a.txt", "other")
        assert files.read_text(spark, f"{tmp_path}/new/a.txt") == "é"


class TestSharedFolder:
    @staticmethod
    def cluster(conf: dict) -> SimpleNamespace:
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_uses_configured_checkpoint_dir(self):
        session = self.cluster({"spark.checkpoint.dir": "hdfs:///shared"})
        assert get_shared_dir(session) == "hdfs:///shared"

    def test_output_dir_is_under_warehouse_dir(self, spark):
        assert get_output_dir(spark, "job").startswith(
            spark.conf.get("spark.sql.warehouse.dir")
        )

    def test_cluster_requires_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(self.cluster({}))
