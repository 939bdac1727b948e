"""Character-level span tagging for texts of any length, using a bidirectional LSTM and a CRF."""

import string
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablegate.llm.lstm_crf import Network, train

# The network's input vocabulary. Visible ASCII characters and line feeds map to themselves. The
# last four symbols represent other lowercase letters, uppercase letters, whitespace and unknowns.
_SYMBOLS = "\n" + string.punctuation + string.digits + string.ascii_letters + "éÉ \0"
_SYMBOL_BY_CATEGORY = {"Lu": "É", "Lt": "É", "Ll": "é", "Lm": "é", "Lo": "é", "Mn": "é"}

WINDOW, OVERLAP = 448, 64
_WINDOW_BATCH_SIZE = 500
_TRAINING_CHARS, _TRAINING_BATCH = 96, 64


class Span(NamedTuple):
    """A labelled range [start, end) of code points in a text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    kinds: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        n_features: int = 11,
        n_hidden: int = 12,
        n_steps: int = 900,
        seed: int = 0,
    ) -> "SpanTagger":
        """Train on fully annotated texts. If they contain no spans, the tagger tags nothing."""
        examples = list(examples)
        kinds = tuple(sorted({span[0] for _, spans in examples for span in spans}))
        network = Network.random(
            len(_SYMBOLS), n_features, n_hidden, len(kinds) + 1, seed
        )
        # Share initial embeddings within each character class so they diverge only as needed.
        for char_class in (
            string.digits,
            string.ascii_lowercase + "é",
            string.ascii_uppercase + "É",
        ):
            network.embedding[_encode_symbols(char_class)] = network.embedding[
                _encode_symbols(char_class[0])
            ]
        if not kinds:
            return cls(kinds, network)

        padding = "\n" * _TRAINING_CHARS
        symbols = _encode_symbols(
            padding + padding.join(text for text, _ in examples) + padding
        )
        tags = np.zeros_like(symbols)
        in_text = np.zeros(len(symbols), bool)
        offset = len(padding)
        for text, spans in examples:
            text_slice = slice(offset, offset + len(text))
            for kind, start, end in spans:
                tags[text_slice][start:end] = kinds.index(kind) + 1
            in_text[text_slice], offset = True, text_slice.stop + len(padding)
        pools = [pool for pool in map(np.flatnonzero, (tags, in_text)) if len(pool)]
        rng = np.random.default_rng(seed)
        timesteps = np.arange(_TRAINING_CHARS)[:, None]

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            # Spans may be rare, so oversample them by centring half of the windows inside one.
            centres = np.concatenate(
                [rng.choice(pool, _TRAINING_BATCH // 2) for pool in pools]
            )
            indices = centres - _TRAINING_CHARS // 2 + timesteps
            # Mask spans truncated at a window edge, or the model would learn to tag short numbers.
            in_span = tags[indices] > 0
            truncated = (
                np.minimum.accumulate(in_span)
                | np.minimum.accumulate(in_span[::-1])[::-1]
            )
            return symbols[indices] * ~truncated, tags[indices] * ~truncated

        return cls(kinds, train(network, sample_batch, n_steps, rate=0.02))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, in order. A span may be longer than a window.

        Each text is split into its own overlapping windows, so its result is independent of the
        other texts in the batch.
        """
        spans_by_text = [[] for _ in texts]
        stride = WINDOW - OVERLAP
        if not texts or not self.kinds:
            return spans_by_text
        sizes = np.array(
            [-(-(len(text) + OVERLAP) // stride) * stride for text in texts]
        )
        padded = (text.ljust(size, "\n") for text, size in zip(texts, sizes))
        windows = sliding_window_view(
            _encode_symbols("\n" * OVERLAP + "".join(padded)), WINDOW
        )[::stride]
        batches = np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE))
        tags = _merge_window_paths(
            np.concatenate([self.network.decode(batch.T).T for batch in batches])
        )

        offsets = np.cumsum(sizes) - sizes + OVERLAP
        boundaries = np.flatnonzero(
            np.diff(tags, prepend=np.uint8(0), append=np.uint8(0))
        ).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            text_idx = max(np.searchsorted(offsets, end) - 1, 0)
            span_start, span_end = np.clip(
                [start, end] - offsets[text_idx], 0, len(texts[text_idx])
            ).tolist()
            if tags[start] and span_start < span_end:
                spans_by_text[text_idx].append(
                    Span(self.kinds[tags[start] - 1], span_start, span_end)
                )
        return spans_by_text


def _merge_window_paths(paths: np.ndarray) -> np.ndarray:
    """Merge the decoded paths of consecutive overlapping windows into one tag per character.

    The merge switches paths at a position where both agree, so it introduces no new transitions.
    It picks the one closest to the middle of the overlap, where both windows have the most context.
    """
    positions = np.arange(OVERLAP)
    tails = paths[:-1, -OVERLAP:]
    heads = paths[1:, :OVERLAP]
    switch_points = (abs(positions - OVERLAP // 2) + OVERLAP * (tails != heads)).argmin(
        axis=1
    )
    merged = paths[:, :-OVERLAP].copy()
    merged[1:, :OVERLAP] = np.where(positions < switch_points[:, None], tails, heads)
    return merged.ravel()


def _encode_symbols(text: str) -> np.ndarray:
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


@cache
def _symbol_table() -> np.ndarray:
    """Map each BMP code point to a symbol id. Higher code points use the last entry."""

    def to_symbol(char: str) -> str:
        if char.isdecimal():
            return str(int(char))
        fallback = (
            " "
            if char.isspace()
            else _SYMBOL_BY_CATEGORY.get(unicodedata.category(char), "\0")
        )
        return char if char in _SYMBOLS else fallback

    return np.array(
        [_SYMBOLS.index(to_symbol(chr(code))) for code in range(2**16)], np.uint8
    )
