"""Parse the records and fields of a CSV split, given whether it starts inside a quoted field.

Text is split on every line feed or delimiter, then parts split inside quotes are rejoined.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUMMARY_TYPE = (
    "split bigint, file string, start bigint, n_records array<bigint>, ends_open array<boolean>,"
    " header string"
)
FRAGMENT_TYPE = (
    "ordinal bigint, file_no int, is_header boolean, place bigint, text string"
)

# Parser state at the start of a split: (inside quotes, number of preceding records, 1-based file
# number, ordinal of that file's header). Records are counted across all files, including headers.
SplitEntry = tuple[bool, int, int, int]

_QUOTED_CONTENT = '(?:[^"]|"")*'


class Parts:
    """Consecutive text segments, with each one's final quote state for both initial states."""

    def __init__(self, texts: pa.Array, delimiter: str):
        sep = rf"\x{{{ord(delimiter):x}}}"
        unquoted = f'(?:[^"{sep}][^{sep}]*)?'
        opening = f'(?:(?:"{_QUOTED_CONTENT}")?{unquoted}{sep})*"'
        has_quote = _to_numpy_mask(pc.match_substring(texts, '"'))
        with_quotes = texts.filter(has_quote)
        self.texts = texts
        self.opens = np.zeros_like(has_quote)
        self._stays = ~has_quote
        self.opens[has_quote] = _regex_mask(
            with_quotes, f"^{opening}{_QUOTED_CONTENT}$"
        )
        self._stays[has_quote] = _regex_mask(
            with_quotes,
            f'^({_QUOTED_CONTENT}"{unquoted}{sep}{opening})?{_QUOTED_CONTENT}$',
        )

    def states(self, in_quotes: bool) -> np.ndarray:
        """Return whether a quote is open before each segment and after the last one.

        Each segment either resets the state to a fixed value, preserves it or toggles it.
        """
        toggles = np.concatenate([[in_quotes], self.opens])
        resets = np.concatenate([[True], self.opens == self._stays])
        n_toggles = np.cumsum(toggles)
        return (
            n_toggles - np.maximum.accumulate((n_toggles - toggles) * resets)
        ) & 1 == 1


class LineBatch(Parts):
    """A batch of consecutive lines. Empty lines are ignored unless they are inside quotes."""

    def __init__(self, texts: pa.Array, delimiter: str):
        super().__init__(texts, delimiter)
        self._is_empty = _regex_mask(texts, r"^\r?$")

    def first_record(self) -> str:
        """Return the first line if it is a complete record, otherwise an empty string."""
        return "" if self.opens[0] or self._is_empty[0] else self.texts[0].as_py()

    def follow(self, in_quotes: bool) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return masks of the lines that start and continue a record, and the final quote state."""
        states = self.states(in_quotes)
        return ~states[:-1] & ~self._is_empty, states[:-1], bool(states[-1])


def summaries(
    delimiter: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's record count and final quote state, starting outside and inside quotes.

    Only the first single-line header the task finds is included; ``header`` is empty elsewhere.
    """
    needs_header = True
    for split_info, line_batches in _iter_splits(batches, delimiter):
        n_records = [0, 0]
        states = [False, True]
        header = ""
        for batch_index, lines in enumerate(line_batches):
            if needs_header and split_info["start"] == batch_index == 0:
                header = lines.first_record()
                needs_header = not header
            for initial_state in (0, 1):
                starts, _, states[initial_state] = lines.follow(states[initial_state])
                n_records[initial_state] += int(starts.sum())
        summary = {"n_records": n_records, "ends_open": states, "header": header}
        yield pa.RecordBatch.from_pylist([split_info | summary])


def pieces(
    delimiter: str, entries: Mapping[int, SplitEntry], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record texts. Records that span splits or batches are fragments with a ``place``."""
    for split_info, line_batches in _iter_splits(batches, delimiter):
        in_quotes, n_preceding, file_no, header_ordinal = entries[split_info["split"]]
        for position, lines in enumerate(line_batches, split_info["start"]):
            was_in_quotes, (starts, continues, in_quotes) = in_quotes, lines.follow(
                in_quotes
            )
            in_record = starts | continues
            ordinals = (n_preceding - 1 + np.cumsum(starts))[in_record]
            n_preceding += int(starts.sum())
            if not len(ordinals):
                continue
            bounds = np.flatnonzero(np.diff(ordinals, prepend=-1, append=-1))
            ordinals = ordinals[bounds[:-1]]
            is_complete = np.ones(len(bounds) - 1, dtype=bool)
            is_complete[0] &= not was_in_quotes
            is_complete[-1] &= not in_quotes
            columns = {
                "ordinal": ordinals,
                "file_no": np.full(len(ordinals), file_no, dtype=np.int32),
                "is_header": ordinals == header_ordinal,
                "place": pa.array(np.full(len(ordinals), position), mask=is_complete),
                "text": _join_ranges(lines.texts.filter(in_record), bounds, "\n"),
            }
            yield pa.record_batch(columns)


def with_cells(
    delimiter: str, names: list[str], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Parse each complete record into the named columns and add its field count as ``width``."""
    is_complete = batch["place"].is_null()
    fields = parse_fields(pc.if_else(is_complete, batch["text"], ""), delimiter)
    starts = fields.offsets.to_numpy()[:-1]
    widths = fields.value_lengths().to_numpy()
    columns = dict(zip(batch.column_names, batch.columns))
    columns |= {"text": pc.if_else(is_complete, None, batch["text"]), "width": widths}
    for index, name in enumerate(names):
        columns[name] = fields.values.take(
            pa.array(starts + index, mask=widths <= index)
        )
    return pa.record_batch(columns)


def parse_fields(records: pa.Array, delimiter: str) -> pa.ListArray:
    """Split into fields. Empty ones are null; those with text after a closing quote stay as is."""
    ends_with_cr = pc.ends_with(records, "\r")
    without_cr = pc.utf8_slice_codeunits(records.filter(ends_with_cr), 0, -1)
    tokens = pc.split_pattern(
        pc.replace_with_mask(records, ends_with_cr, without_cr), delimiter
    )
    bounds = np.flatnonzero(~Parts(tokens.values, delimiter).states(False))
    fields = _join_ranges(tokens.values, bounds, delimiter)
    is_quoted = pc.and_(pc.starts_with(fields, '"'), pc.ends_with(fields, '"'))
    unquoted = pc.utf8_slice_codeunits(fields.filter(is_quoted), 1, -1)
    fields = pc.replace_with_mask(
        fields, is_quoted, pc.replace_substring(unquoted, '""', '"')
    )
    offsets = np.searchsorted(bounds, tokens.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pc.if_else(pc.equal(fields, ""), None, fields)
    )


def _iter_splits(
    batches: Iterator[pa.RecordBatch], delimiter: str
) -> Iterator[tuple[dict, Iterator[LineBatch]]]:
    """Yield each split's metadata and line batches, with any byte order mark removed."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:stop] for start, stop in zip([0, *bounds], [*bounds, None])
            )

    def iter_lines(
        chunks: Iterator[pa.RecordBatch], is_file_start: bool
    ) -> Iterator[LineBatch]:
        for index, chunk in enumerate(chunks):
            texts = chunk["text"]
            if is_file_start and not index:
                without_bom = pc.replace_substring_regex(texts[:1], r"^\x{FEFF}", "")
                texts = pa.concat_arrays([without_bom, texts[1:]])
            yield LineBatch(texts, delimiter)

    for info, chunks in groupby(
        iter_chunks(), lambda c: c[:1].drop_columns("text").to_pylist()[0]
    ):
        yield info, iter_lines(chunks, info["start"] == 0)


def _join_ranges(texts: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    groups = pa.ListArray.from_arrays(bounds.astype(np.int32), texts)
    return pc.binary_join(groups, pa.scalar(separator, texts.type))


def _regex_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    return _to_numpy_mask(pc.match_substring_regex(texts, pattern))


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
