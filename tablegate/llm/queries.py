"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang) and, for the jobs that need them,
``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and ``pages.parquet``
(page_id, url, html). Jobs whose operator produces text or tokens return digests instead, which are
cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    transform,
    trim,
)

from tablegate.llm import (
    decontamination,
    language,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    tokens,
    url_filter,
    warc,
)
from tablegate.llm.url_examples import generate_synthetic_urls
from tablegate.llm.url_filter import ALLOW, BLOCK, UrlRule
from tablegate.sources.files import generate_unique_name
from tablegate.sources.splits import repartition_if_needed
from tablegate.sources.workspace import get_output_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
N_SHARDS = 8
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_file() -> str:
    """Return the path of the jobs' tokenizer, under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of them out of training for evaluation."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", _crc32(col("doc_id")) % 3 == 1
    )
    dictionaries = language.train_dictionaries(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    detections = pii.find_personal_data(
        read_documents(spark, data_dir), pii.starter_tagger()
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating passages of 20 or more words."""
    deduplicated = repeats.remove_repeated_passages(
        read_documents(spark, data_dir), window=20
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the starter model."""
    model = url_filter.train_url_model(generate_synthetic_urls(spark))
    classified = url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, model
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, and any learned rule that rejects it."""
    docs = read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = quality.classify_quality(docs, rules)
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return near_duplicates.find_duplicate_clusters(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 4096 tokens."""
    docs = read_documents(spark, data_dir)
    chunks = tokens.tokenize(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    packed = packing.pack(chunks, SEQUENCE_TOKENS)
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item ids and the minimum edit distance."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        array_min("matches.edits").alias("fewest_edits"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with balanced row counts, colocating identical texts.

    Each run writes the shards to a new directory under the job's output directory and reads them
    back.
    """
    text = ifnull("text", lit(""))
    size = (octet_length(text).cast("bigint") + 1).alias("size")
    digest = _crc32(text).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = sharding.assign_shards(docs, N_SHARDS, key=struct(size, digest))
    path = (
        f"{get_output_dir(spark, 'document_shards')}/{generate_unique_name('shards')}"
    )
    sharding.write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    assignments = stored.select(
        "doc_id", size, digest, lit("rows").alias("law"), "shard", "slot"
    )
    # Bounded-load placement depends on all rows, so a row's shard in a larger ring cannot be
    # derived from that row alone.
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document grants and the known licence sentences that matched."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return lexical_search.search(docs, benchmark, k=50)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's WARC record type and, for revisits, the identical page it refers to.

    Each run writes the archives to a new directory under the job's output directory and reads them
    back.
    """
    archive_dir = (
        f"{get_output_dir(spark, 'archived_pages')}/{generate_unique_name('archives')}"
    )
    pages = repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    warc.write_archives(warc.pages_to_captures(pages), archive_dir)
    records = warc.resolve_revisits(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def _crc32(value: Column) -> Column:
    return crc32(value.cast("string").cast("binary"))
