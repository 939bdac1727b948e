"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from tablegate.llm import workers
from tablegate.llm.frames import (
    CHUNK_BYTES,
    to_record_batch,
    iter_chunk_slices,
    map_batches,
)

TOKEN_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)

# Each Python worker caches the token ids of up to this many words, using about 50 MB.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
_PROBE_TEXT = " One  of THE\tfew,\r\n\n 12 3\vit\f's \u0301é Café?! (that's dogs' all)."


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row (doc_id, piece, start, length, ids) per piece.

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``max_tokens`` are split, into pieces of that length plus any remainder. ``ids``
    holds little-endian unsigned 32-bit integers, and ``start`` is the piece's token offset in the
    document. Null and duplicate document ids pass through unchanged; other columns are dropped.
    Empty input produces empty output.

    ``tokenizer_file`` is a local JSON file for the tokenizers library. It is shipped to the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = workers.kept(_CachingEncoder, tokenizer_json)
        end_bytes = np.array([end_id], TOKEN_TYPE).tobytes()
        for chunk in iter_chunk_slices(batch["text"], 2 * CHUNK_BYTES):
            encoded = encoder.encode(batch["text"][chunk])
            documents = zip(batch["doc_id"][chunk].to_pylist(), encoded)
            pieces = (
                _split_into_pieces(doc_id, ids + end_bytes, max_tokens)
                for doc_id, ids in documents
            )
            yield to_record_batch(
                [piece for doc_pieces in pieces for piece in doc_pieces], _PIECE_SCHEMA
            )

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return map_batches(texts, tokenize_batch, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_id: int | None, encoded: bytes, max_tokens: int
) -> Iterator[tuple]:
    ids = np.frombuffer(encoded, TOKEN_TYPE)
    for piece, start in enumerate(range(0, len(ids), max_tokens)):
        piece_ids = ids[start : start + max_tokens]
        yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching works for tokenizers that ignore case and whitespace and split letters from punctuation.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = _load(tokenizer_json)
        self._known = {}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, *map(str.upper, added_tokens)])
        expected = self._ids(probe).tobytes()
        # Words never contain a line feed, so it can delimit a batch of words in one encode call.
        self._tokenizer.add_special_tokens(["\n"])
        self._can_split = self._by_word(pa.array([probe])) == [expected]
        if not self._can_split:
            self._tokenizer = _load(tokenizer_json)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._can_split:
            return self._by_word(texts)
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = pc.coalesce(pc.ascii_lower(letters), dict_encoded.dictionary)
        ids = pc.binary_join_element_wise(
            *map(self._look_up, (stems, punctuation.fill_null(""))), b""
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, distinct), object)
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = np.fromiter(self._each(distinct[misses].tolist()), object)
        cacheable = (
            (w, i)
            for w, i in zip(distinct[misses], ids[misses])
            if len(w) <= _MAX_CACHED_WORD_LENGTH
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _each(self, words: list[str], batch_size: int = 64) -> Iterator[bytes]:
        delimiter_id = self._tokenizer.token_to_id("\n")
        item_size = TOKEN_TYPE.itemsize
        for start in range(0, len(words), batch_size):
            ids = self._ids("\n".join(words[start : start + batch_size]))
            data = ids.tobytes()
            offsets = [
                -item_size,
                *(item_size * np.flatnonzero(ids == delimiter_id)).tolist(),
                len(data),
            ]
            yield from (
                data[left + item_size : right]
                for left, right in zip(offsets, offsets[1:])
            )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_TYPE)


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
