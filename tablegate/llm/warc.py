"""Read and write deduplicated WARC files, where duplicate payloads are stored as revisit records.

*Captures* are rows of (page_id, url, date, http_head, payload), where date is an ISO 8601 string
and the last two are binary. To deduplicate existing archives and regenerate their headers::

    write_archives(restore_captures(read_records(spark, old_folder)), new_folder)

All I/O uses Spark's built-in text source, so any file system Spark supports will work, and retried
tasks do not leave duplicate files.
"""

import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    get,
    ifnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.llm import warc_records, workers
from tablegate.llm.frames import CHUNK_BYTES, to_record_batch, map_batches
from tablegate.llm.warc_records import VERSION_PREFIX, sanitize_uri
from tablegate.operators.ranking import collect_largest
from tablegate.operators.skew import skew_join, adaptive_join
from tablegate.sources import files
from tablegate.sources.workspace import materialize, stage

RESPONSE, REVISIT = "response", "revisit"

_SUFFIX = ".warc.gz"
_GZIP_LEVEL, _GZIP_FORMAT = 5, 31
_PAGE_ID_HEADER = "Page-Id"
_CAPTURE_COLUMNS = ["page_id", "url", "date"]
_PAYLOAD_COLUMNS = ["payload_digest", "payload_bytes", "payload"]
_MAX_CONCURRENT_RENAMES = 32
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Convert pages (page_id, url, html) to captures.

    ``date`` defaults to the current time. Null html becomes an empty payload.
    """
    payload = ifnull("html", lit("")).cast("binary")
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        lit(f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        format_string(head_template, length(payload)).cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(captures: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record per capture to a new folder of .warc.gz files, one gzip member per record.

    Payloads of at least ``min_bytes`` are deduplicated: the capture with the highest page_id
    becomes the response and the rest become revisits. Ties are broken by URL and date, with nulls
    lowest; among duplicate rows, only one is the response. Finding duplicates shuffles only
    headers. Payloads are read twice, and are not shuffled if few of them turn out to be duplicated.

    A null payload is treated as empty, and there is no limit on payload size or duplicate count.
    Spaces and control characters in a URL are percent-encoded, and a null URL becomes about:blank.
    Other columns are ignored. Empty input produces a folder with no records.
    """
    payload = ifnull("payload", lit(b""))
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    digest = struct(
        unhex(sha1(payload)).alias("sha1"), xxhash64(payload).alias("other")
    )
    rows = captures.select(
        *_CAPTURE_COLUMNS, "http_head", payload.alias("payload"), digest.alias("digest")
    )
    rows = _with_originals(rows, min_bytes)
    rows = rows.withColumn("payload", when(~col("is_revisit"), col("payload")))
    members = map_batches(rows, _gzip_members, pa.schema({"member": pa.binary()}))
    members.select(col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )
    _add_archive_suffix(captures.sparkSession, folder)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from all .warc.gz files under a folder.

    Each file is read by a single task. ``payload_digest`` is the declared digest in uppercase
    base32, or is computed if a response declares none. Revisits have null ``payload`` and
    ``payload_bytes``. A truncated file or a block SHA-1 mismatch raises an error.
    """
    schema = (
        _RECORD_SCHEMA if payloads else _RECORD_SCHEMA.remove(len(_RECORD_SCHEMA) - 1)
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for line in zip(*(c.to_pylist() for c in batch.columns))
        )
        rows, n_bytes = [], 0
        for file, file_lines in groupby(lines, itemgetter(0)):
            for row in _parse_archive_file(
                file, (fragment for _, fragment in file_lines)
            ):
                rows.append(row[: len(schema)])
                if (
                    n_bytes := n_bytes + len(row[-1] or b"") + 1_000
                ) >= 4 * CHUNK_BYTES:
                    yield to_record_batch(rows, schema)
                    rows, n_bytes = [], 0
        yield to_record_batch(rows, schema)

    workers.prepare(spark)
    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    fragments = reader.text(folder, lineSep=VERSION_PREFIX.decode())
    fragments = fragments.select("_metadata.file_path", col("value").cast("binary"))
    return fragments.mapInArrow(parse_batches, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that page_id as refers_to.

    A revisit references its response by payload digest, record id or both. If several responses
    match, the one with the highest page_id is used; unmatched revisits keep their nulls. Only
    revisits and the responses they reference are joined, and the join handles skew from many
    revisits referencing the same response.
    """

    def build_join_key(*names: str) -> Column:
        return nullif(concat_ws(" ", *names), lit(""))

    records, keys = stage(records), ["link"]
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.where(col("record_type") == REVISIT)
    revisits = revisits.withColumn(
        "link", build_join_key("payload_digest", "refers_to_record")
    )

    candidate_keys = array(
        build_join_key("payload_digest", "record_id"),
        build_join_key("payload_digest"),
        build_join_key("record_id"),
    )
    keyed_responses = responses.withColumn("link", explode(candidate_keys))
    referenced_responses = adaptive_join(
        keyed_responses, revisits.groupBy(keys).count(), keys, "count"
    )
    original = F.max(struct("page_id", "record_id", *payload_columns)).alias("original")
    originals = materialize(referenced_responses.groupBy(*keys, "count").agg(original))
    filled_columns = {
        name: ifnull(col("original")[name], name) for name in payload_columns
    }
    resolved = (
        skew_join(revisits, originals, keys, "count", keep_unmatched=True)
        .withColumns(filled_columns | {"refers_to": col("original.page_id")})
        .select(*records.columns, "refers_to")
    )
    return resolved.unionByName(responses, allowMissingColumns=True)


def restore_captures(records: DataFrame) -> DataFrame:
    """Reconstruct captures from records. A revisit whose response is missing raises an error."""
    missing_error = raise_error(
        format_string("the response revisited by %s is absent", "record_id")
    )
    payload = ifnull("payload", missing_error).alias("payload")
    return resolve_revisits(records).select(*_CAPTURE_COLUMNS, "http_head", payload)


def _with_originals(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``is_revisit`` flag and, for duplicated payloads, the ``original`` capture."""
    capture = struct(*_CAPTURE_COLUMNS)
    first, second = (get(collect_largest(capture, 2), i) for i in (0, 1))
    duplicates = materialize(
        rows.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            first.alias("original"),
            (first == second).alias("is_tied"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    rows = adaptive_join(rows, duplicates, ["digest"], "n", keep_unmatched=True)
    rows = rows.withColumn("is_revisit", (capture != col("original")).eqNullSafe(True))
    if duplicates.where("is_tied").isEmpty():
        return rows

    # Duplicate rows need a generated id as a tiebreaker, which is stable only after staging.
    is_tied_original = col("is_tied").eqNullSafe(True) & ~col("is_revisit")
    copies = stage(
        rows.where(is_tied_original).withColumn("copy", monotonically_increasing_id())
    )
    first_copies = copies.groupBy("digest").agg(
        expr("min(copy) first"), expr("count(*) n_copies")
    )
    resolved = skew_join(copies, first_copies, ["digest"], "n_copies")
    resolved = resolved.withColumn("is_revisit", col("copy") != col("first"))
    return rows.where(~is_tied_original).union(resolved.select(rows.columns))


def _add_archive_suffix(spark: SparkSession, folder: str) -> None:
    """Rename the .txt output to .warc.gz, concurrently because object store renames are slow."""

    def rename(name: str) -> None:
        files.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{_SUFFIX}"
        )

    part_files = (
        name for name in files.list_directory(spark, folder) if name.endswith(".txt")
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, part_files))


def _gzip_members(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Gzip each record, omitting the trailing zero byte that the text writer appends."""

    def compress(content: bytes) -> bytes:
        member = zlib.compress(content, _GZIP_LEVEL, _GZIP_FORMAT)
        # The last byte is the high byte of the uncompressed length. From 16 MB up it is nonzero,
        # so append an empty member to end on a zero byte.
        return member + compress(b"") if member[-1] else member[:-1]

    members = pa.array(
        [compress(_serialize_row(row)) for row in rows.to_pylist()], pa.binary()
    )
    yield pa.record_batch({"member": members})


def _serialize_row(row: dict) -> bytes:
    original = row["original"]
    is_revisit = row["is_revisit"]
    # A revisited response needs a deterministic id so that every task derives the same one.
    original_id = original and uuid.uuid5(
        uuid.NAMESPACE_URL, repr((row["digest"], original))
    )
    is_http = bool(row["http_head"])
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{(original_id if original and not is_revisit else uuid.uuid4()).urn}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": sanitize_uri(row["url"]),
        "WARC-Payload-Digest": warc_records.format_sha1_digest(row["digest"]["sha1"]),
        "Content-Type": "application/http;msgtype=response" if is_http else None,
        _PAGE_ID_HEADER: row["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
            "WARC-Refers-To-Target-URI": sanitize_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    return warc_records.serialize_record(
        fields, (row["http_head"] or b"") + (row["payload"] or b"")
    )


def _parse_archive_file(file: str, fragments: Iterator[bytes]) -> Iterator[tuple]:
    """Parse rows from a file split on ``VERSION_PREFIX``, which may also occur inside a payload."""
    stream = chain(
        [next(fragments)], (VERSION_PREFIX + fragment for fragment in fragments)
    )
    try:
        for fields, block in warc_records.parse_records(stream):
            if (record_type := fields.get("warc-type")) not in (RESPONSE, REVISIT):
                continue
            head, payload = warc_records.split_block(fields, block)
            page_id, declared_digest = fields.get(_PAGE_ID_HEADER.lower()), fields.get(
                "warc-payload-digest"
            )
            digest = (
                warc_records.normalize_digest(declared_digest)
                if declared_digest
                else None
            )
            if record_type == RESPONSE and not digest:
                digest = warc_records.compute_digest(payload)
            yield (
                file,
                fields.get("warc-record-id"),
                record_type,
                page_id and int(page_id),
                fields.get("warc-target-uri", "").strip("<>"),
                fields.get("warc-date"),
                fields.get("warc-refers-to") or None,
                digest,
                *(
                    (len(payload), head, payload)
                    if record_type == RESPONSE
                    else (None, head, None)
                ),
            )
    except ValueError as error:
        raise ValueError(f"cannot read {file}: {error}") from error
