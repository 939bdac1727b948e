"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tablegate.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    queries,
    tokens,
)
from tablegate.llm.frames import pack_row, unpack_row
from tablegate.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages.

    The classifier is trained on rows with a ``lang`` label and applied to all rows. Null texts and
    texts without letters are dropped, as is every text if no row is labeled. Long texts are not
    truncated, extra columns are preserved regardless of name, and empty input gives empty output.
    """
    dictionaries = language.train_dictionaries(docs)
    classified_df = language.identify_language(
        pack_row(docs, text=col("text")), dictionaries
    )
    return unpack_row(classified_df.filter("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Rows with no words or no id are never treated as duplicates. Long texts are not truncated, extra
    columns are preserved regardless of name, and empty input gives empty output.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match.

    Texts and items may be of any length. Duplicate rows are kept or dropped together, extra columns
    are preserved regardless of name, and empty input gives empty output.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts stay null.

    Long texts are not truncated, extra columns are preserved regardless of name, and empty input
    gives empty output.
    """
    masked_df = pii.mask_personal_data(docs, pii.starter_tagger())
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence.

    A null or empty text produces one chunk containing only the end-of-document token, and a long
    text is split into as many chunks as needed. Duplicate rows are packed separately, other columns
    are dropped, and empty input gives empty output.
    """
    seq_len = queries.SEQUENCE_TOKENS
    chunks_df = tokens.tokenize(
        docs, queries.tokenizer_file(), seq_len, queries.END_OF_DOCUMENT
    )
    return packing.pack(chunks_df, seq_len).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
