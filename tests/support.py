"""Test helpers for comparing results and reading tables without Spark."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.queries import sql
from tablegate.rulebook import RULE_TABLES

DATA_TABLES = (
    "facilities",
    "facilities_prior",
    "uploads",
    "upload_rows",
    "csv_files",
    "workbooks",
    "run_reports",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def load_distinct_lines(data_dir: str) -> list[dict]:
    lines = records(data_dir, "upload_rows")
    return list({(line["upload_id"], line["line_no"]): line for line in lines}.values())


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with tables preloaded, as its Parquet filters can let NaN through."""
    connection = duckdb.connect()
    for name in (*DATA_TABLES, *RULE_TABLES):
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM '{source}'")
    return connection


def assert_matches_sql(df: DataFrame, connection, query_name: str) -> None:
    expected = connection.sql(sql.build_statement(query_name))
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def max_codegen_method_size(df: DataFrame) -> int:
    """Return the largest generated method's bytecode size. AQE must be off, as it defers codegen."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [(math.isnan(v), v) for v in row if isinstance(v, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
