"""Compression-based language identification.

A text compresses best with a dictionary in its own language. Each language gets a Zstandard
raw-content dictionary built from sampled excerpts, and the predicted language is the one whose
dictionary gives the smallest compressed size.
"""

import string
from collections.abc import Mapping
from functools import partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tablegate.llm.frames import make_text_udf, with_struct_fields
from tablegate.operators.ranking import collect_smallest

UNDETERMINED = "und"

# Lower levels miss too many dictionary matches to distinguish languages.
_COMPRESSION_LEVEL = 6
# Long texts soon match against themselves instead of the dictionary, so compress them in
# independent blocks.
_COMPRESSION_BLOCK_BYTES = 2048
_IGNORED_CHARS = (string.punctuation + string.digits).encode()


def train_dictionaries(
    labelled_docs: DataFrame,
    excerpts_per_language: int = 512,
    excerpt_chars: int = 192,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a sample of ``excerpts_per_language`` documents.

    Each document contributes ``excerpt_chars`` characters from a pseudo-random offset. Sampling is
    hash-based, so it does not depend on partitioning or row order. Rows with a null language or no
    letters are ignored, and empty input produces no dictionaries. Raises ``ValueError`` if there
    are more than ``max_languages`` languages, which bounds the data sent to each task.
    """
    row_hash = xxhash64("doc_id", "text")
    start = pmod(row_hash, greatest(length("text") - excerpt_chars, lit(1))).cast("int")
    excerpt = substring("text", start + 1, excerpt_chars).cast("binary")
    sample_agg = collect_smallest(
        struct(row_hash, excerpt.alias("excerpt")), excerpts_per_language
    )
    valid_df = labelled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    samples = (
        valid_df.groupBy("lang").agg(sample_agg["excerpt"]).take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(f"more than {max_languages} languages: raise max_languages")
    return {
        lang: _normalize_text(b" ".join(excerpts)) for lang, excerpts in sorted(samples)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on the full text, without a shuffle.

    The score is the margin: the fraction of bytes the best dictionary saves over the runner-up, or
    over compression without a dictionary if there is only one. A document is rejected if its score
    is below ``min_margin``, as happens for mixed-language texts and for scripts that no dictionary
    covers. Rejected documents keep their top prediction. Ties resolve to the language that sorts
    first, with score 0.

    Texts that are null or contain no letters are labelled ``und`` with score 0 and rejected, as is
    every text if ``dictionaries`` is empty. Rows are classified independently, so ids and
    duplicates have no effect. Empty input produces empty output.
    """
    classify_udf = make_text_udf(
        partial(_classify_texts, dict(dictionaries), min_margin),
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(docs, classify_udf("text"))


def _classify_texts(
    dictionaries: dict[str, bytes], min_margin: float, texts: list[bytes]
) -> list[tuple]:
    compressors = {
        lang: _make_compressor(content) for lang, content in dictionaries.items()
    }

    def classify(text: bytes) -> tuple[str, float, bool]:
        if not compressors or not any(map(str.isalpha, text.decode(errors="replace"))):
            return UNDETERMINED, 0.0, True
        normalized = _normalize_text(text)
        sizes = sorted(
            (_compressed_size(compressor, normalized), lang)
            for lang, compressor in compressors.items()
        )
        best_size, lang = sizes[0]
        runner_up_size = (
            sizes[1][0]
            if len(sizes) > 1
            else _compressed_size(_make_compressor(b""), normalized)
        )
        margin = max(1 - best_size / runner_up_size, 0.0)
        return lang, margin, margin < min_margin

    return [classify(text) for text in texts]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text, strip digits and punctuation, and collapse whitespace.

    These features reflect style more than language.
    """
    lowercased = text.decode(errors="replace").lower().encode()
    return b" ".join(lowercased.translate(None, _IGNORED_CHARS).split())


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary if content else None)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, len(text), _COMPRESSION_BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _COMPRESSION_BLOCK_BYTES]))
        for start in starts
    )
