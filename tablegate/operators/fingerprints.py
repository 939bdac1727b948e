"""Digests of tables and groups that ignore row order and partitioning but count duplicate rows.

Each row is hashed, the hashes are summed as integers, and the sums are hashed again. Summing needs
no sort, and partial aggregation reduces each group to one row per task before the shuffle. The
digests are for change detection only; they do not protect against deliberately crafted collisions.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    count,
    expr,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    sha2,
    substring,
    to_json,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablegate.functions.columns import as_column, typed_literal
from tablegate.functions.numbers import normalize_floats
from tablegate.operators.cells import unpivot_columns
from tablegate.operators.skew import skew_join

# Casting to this type allows 10**19 bigints to be summed without overflow.
_DIGEST_SUM_TYPE = "decimal(28, 0)"


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 of a row's values, independent of column order.

    The values are prefixed with their lengths, which distinguishes null from an empty string and
    keeps column boundaries unambiguous. NaN is treated as null and -0.0 as 0.0.
    """
    string_values = [
        _to_comparable_string(field)
        for field in sorted(fields, key=lambda field: field.name)
    ]
    lengths = array(*map(octet_length, string_values)).cast("array<string>")
    return sha2(concat_ws(";", array_join(lengths, ",", "-"), *string_values), 256)


def content_digest(digest_column: str, column_names: Iterable[str]) -> Column:
    """Aggregate a column of ``row_digest`` values into one 64-character hex digest."""
    header = lit(json.dumps(sorted(column_names)))
    return sha2(
        concat_ws(":", header, count("*"), *_sum_digest_halves(digest_column)), 256
    )


def fingerprints(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and the ``digest`` of the given columns, for the table or per group."""
    hashed_df = rows.select(
        *by, row_digest(rows.schema[name] for name in columns).alias("row_digest")
    )
    return fingerprints_from_digests(hashed_df, columns, by)


def fingerprints_from_digests(
    hashed_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``fingerprints`` from a precomputed ``row_digest`` column."""
    digest = content_digest("row_digest", columns)
    return hashed_df.groupBy(*by).agg(
        count("*").alias("n_rows"), digest.alias("digest")
    )


def with_first_equal_id(fingerprints_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``first_equal_id``, the lowest id that has the same digest."""
    first_ids_df = fingerprints_df.groupBy("digest").agg(
        F.min(id_column).alias("first_equal_id"), count("*").alias("_n")
    )
    return skew_join(fingerprints_df, first_ids_df, ["digest"], "_n").drop("_n")


def compare_group_fingerprints(
    prior_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return each group's row count and digest in two releases, with an ``unchanged`` flag."""
    prior_digests_df = fingerprints(prior_df, columns, by).toDF(
        *by, "n_prior", "digest_prior"
    )
    current_digests_df = fingerprints(current_df, columns, by).toDF(
        *by, "n_current", "digest_current"
    )
    digest_prior = F.max("digest_prior")
    digest_current = F.max("digest_current")
    return (
        prior_digests_df.unionByName(current_digests_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            zeroifnull(F.max("n_prior")).alias("n_prior"),
            zeroifnull(F.max("n_current")).alias("n_current"),
            digest_prior.eqNullSafe(digest_current).alias("unchanged"),
            digest_prior.alias("digest_prior"),
            digest_current.alias("digest_current"),
        )
    )


def column_digests(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    id_column: str | None = None,
) -> DataFrame:
    """Return an MD5 ``digest`` per ``column_name``, so that a change can be traced to its column.

    With an ``id_column``, each value is hashed with its row id, so swapping values between rows
    also changes the digest.
    """
    id_columns = [id_column] if id_column else []
    unpivoted_df = unpivot_columns(
        rows,
        {name: _to_comparable_string(rows.schema[name]) for name in columns},
        [*by, *id_columns],
    )
    # xxhash64 skips nulls, so null and the empty string hash differently.
    cell_hash = xxhash64(*id_columns, "value").cast(_DIGEST_SUM_TYPE)
    digest = md5(concat_ws(":", count("*"), F.sum(cell_hash)))
    return unpivoted_df.groupBy(*by, "column_name").agg(digest.alias("digest"))


def keyed_column_digests(
    fields: Iterable[StructField], row_id: Column
) -> tuple[dict, Column]:
    """Return per-row hash columns and an aggregate over them that maps column names to digests.

    Each value is hashed with its row id, and the aggregate can share a scan with other aggregates.
    Row ids must be unique because the hashes are combined with XOR.
    """
    fields = list(fields)
    values = (
        (
            _to_comparable_string(f)
            if "map<" in f.dataType.simpleString()
            else normalize_floats(f)
        )
        for f in fields
    )
    hash_columns = {
        f"_cell_hash_{i}": xxhash64(row_id, value) for i, value in enumerate(values)
    }
    digests_sql = ", ".join(
        f"lpad(hex(ifnull(bit_xor({name}), 0)), 16, '0')" for name in hash_columns
    )
    names = typed_literal([field.name for field in fields], "array<string>")
    return hash_columns, map_from_arrays(
        names, expr(f"cast(array({digests_sql}) AS array<string>)")
    )


def _sum_digest_halves(digest_column: str) -> list[Column]:
    """Sum a 64-bit hash of each half of the digests. Hashing is faster than parsing the hex."""
    halves = (substring(digest_column, start, 32) for start in (1, 33))
    return [F.sum(xxhash64(half).cast(_DIGEST_SUM_TYPE)) for half in halves]


def _to_comparable_string(field: StructField) -> Column:
    value = as_column(field.name)
    match field.dataType:
        case StringType():
            return value
        case BinaryType():
            return F.hex(value)
        case TimestampType():
            return unix_micros(value).cast("string")
        case ArrayType() | MapType() | StructType():
            return to_json(value, {"timeZone": "UTC"})
    return normalize_floats(field).cast("string")
