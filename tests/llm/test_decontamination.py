import random
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tablegate.llm import decontamination, queries
from tablegate.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    normalise,
)
from tablegate.llm.edit_search import (
    ItemIndex,
    SearchItems,
    fewest_edits,
    window_layout,
    walks_needed,
)
from tests.llm.support import with_conflicting_columns, documents, random_text
from tests.plain import group_by
from tests.support import create_df, records

BENCHMARK_ITEMS = [(n, random_text(8 + 3 * n, 500 + n)) for n in range(25)]


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def matches(spark, rows, items, **kwargs) -> dict:
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **kwargs
    )
    return {row.doc_id: dict(row.matches) for row in result_df.collect()}


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """The text with random insertions, deletions and changes, made up for the test."""
    chars = list(text)
    for _ in range(n_edits):
        position, (n_removed, replacement) = rng.randrange(len(chars)), rng.choice(
            [(0, "q"), (1, ""), (1, "x")]
        )
        chars[position : position + n_removed] = replacement
    return "".join(chars)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_distance_equals_dynamic_programming(item, text):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert fewest_edits(item.encode(), text.encode()) == min(row)


def edited(
    item: bytes, edit_type: str, evenly_spaced: bool, rng: random.Random
) -> bytes:
    """The item with a tenth of its length in edits of one kind, made up for the test."""
    n_edits = len(item) // 10
    mutated = bytearray(item)
    offset = rng.randrange(10)
    positions = (
        range(offset, 10 * n_edits, 10)
        if evenly_spaced
        else sorted(rng.sample(range(len(item)), n_edits))
    )
    for position in reversed(positions):
        mutated[position : position + (edit_type != "insert")] = rng.choices(
            b"jqxz07", k=edit_type != "delete"
        )
    return bytes(mutated)


def brute_force_matches(text: bytes, items: dict[int, bytes]) -> dict[int, int]:
    """Return the edit distance of each matching item, keyed by item ID.

    With k edits, at least one of an item's k + 1 segments is unchanged (pigeonhole principle),
    so only items with a segment that occurs in the text are scored.
    """
    distances = {}
    for item_id, item in items.items():
        k = len(item) // 10
        segment_len = len(item) // (k + 1)
        if segment_len and any(
            item[i : i + segment_len] in text
            for i in range(0, segment_len * (k + 1), segment_len)
        ):
            distances |= (
                {item_id: distance}
                if (distance := fewest_edits(item, text)) <= k
                else {}
            )
    return distances


def test_job_matches_brute_force_search(spark, small_dir):
    docs, items = (
        {row[key]: normalise(row["text"].encode()) for row in records(small_dir, table)}
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    rows = queries.benchmark_contamination(spark, small_dir).collect()
    assert len(rows) == len(docs) and any(row.contaminated for row in rows)
    for row in rows:
        expected = brute_force_matches(docs[row.doc_id], items)
        expected_ids = ",".join(map(str, sorted(expected)))
        assert row[1:] == (
            bool(expected),
            len(expected),
            min(expected.values(), default=None),
            expected_ids,
        )


def test_job_finds_all_verbatim_items_without_false_positives(spark, usual_dir):
    docs, items = (
        {row[key]: normalise(row["text"].encode()) for row in records(usual_dir, table)}
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    rows = queries.benchmark_contamination(spark, usual_dir).collect()
    assert len(rows) == len(docs) and any(row.contaminated for row in rows)
    for row in rows:
        text, matched_ids = docs[row.doc_id], {
            int(item_id) for item_id in row["items"].split(",") if item_id
        }
        assert matched_ids >= {
            item_id for item_id, item in items.items() if item in text
        }
        assert all(
            10 * fewest_edits(items[item_id], text) <= len(items[item_id])
            for item_id in matched_ids
        )
        assert row.contaminated == bool(matched_ids)


def test_unedited_copies_are_found_at_every_offset(spark):
    reformatted = [text.upper().replace(" ", ",\n  ") for _, text in BENCHMARK_ITEMS]
    rows = [(n, "z" * (n // 5) + reformatted[n % 25]) for n in range(1_000)]
    assert matches(spark, rows, BENCHMARK_ITEMS) == {
        n: {n % 25: 0} for n in range(1_000)
    }


def test_edited_copies_meet_target_recall_with_exact_distances(spark):
    rng, rows, expected = random.Random(1), [], {}
    for n in range(800):
        item = BENCHMARK_ITEMS[n % 25][1]
        edited_item = apply_random_edits(item, rng.randint(1, len(item) // 7), rng)
        rows.append(
            (
                n,
                f"{random_text(n % 30, 1000 + n)} {edited_item} {random_text(n % 20, 2000 + n)}",
            )
        )
        distance = fewest_edits(item.encode(), normalise(rows[-1][1].encode()))
        expected[n] = {n % 25: distance} if 10 * distance <= len(item) else {}
    actual = matches(spark, rows, BENCHMARK_ITEMS, recall=0.95)
    assert all(actual[n] in ({}, expected[n]) for n in expected)
    assert sum(map(len, actual.values())) >= 0.93 * sum(map(len, expected.values()))


def test_meets_target_recall_at_max_edit_distance(spark):
    rng, rows = random.Random(2), []
    for n in range(1_000):
        item = BENCHMARK_ITEMS[n % 25][1]
        edited_item = apply_random_edits(item, len(item) // 10, rng)
        text = f"{random_text(n % 30, 1000 + n)} {edited_item} {random_text(n % 20, 2000 + n)}"
        if 10 * fewest_edits(item.encode(), normalise(text.encode())) <= len(item):
            rows.append((n, text))
    actual = matches(spark, rows, BENCHMARK_ITEMS, recall=0.95)
    assert sum(n % 25 in actual[n] for n, _ in rows) >= 0.93 * len(rows) > 700


def test_meets_target_recall_for_each_edit_type(usual_dir):
    items = [normalise(row["text"].encode()) for row in records(usual_dir, "benchmark")]
    items += [
        random_text(30, n).encode()[:length]
        for n, length in enumerate([12, 19, 30, 45, 60] * 4)
    ]
    items_by_layout = group_by(items, lambda item: window_layout(len(item), 0.1))
    walks_by_layout = {
        layout: range(walks_needed(texts, 0.1, 0.95))
        for layout, texts in items_by_layout.items()
    }
    index = ItemIndex(
        SearchItems(
            items,
            [walks_by_layout[window_layout(len(item), 0.1)] for item in items],
            0.1,
        )
    )
    rng = random.Random(3)
    for edit_type in ("insert", "delete", "substitute"):
        for evenly_spaced in (False, True):
            edited_items = [
                edited(item, edit_type, evenly_spaced, rng) for item in items * 8
            ]
            texts = [
                b"-" * rng.randrange(40) + edited_item + b"-" * 9
                for edited_item in edited_items
            ]
            n_found = sum(
                text_idx % len(items) == item_idx
                for text_idx, item_idx, _ in index.matches(texts)
            )
            assert n_found >= 0.93 * len(texts), (edit_type, evenly_spaced)


def test_items_of_any_length_are_found_verbatim_and_edited(spark):
    rng = random.Random(4)
    lengths = [12, 2_000, 100_000]
    items = [
        (n, normalise(random_text(n, n).encode()[: n - 1] + b"x")) for n in lengths
    ]
    rows = [(n, f"before {item.decode()} after") for n, item in items]
    rows += [
        (-n, f"before {edited(item, 'substitute', True, rng).decode()}")
        for n, item in items
    ]
    rows += [(0, items[-1][1][:50_000].decode())]
    actual = matches(spark, rows, [(n, item.decode()) for n, item in items])
    assert actual.pop(0) == {} and all(actual[n] == {n: 0} for n in lengths)
    assert all(0.09 * n - 1 < actual[-n][n] <= n // 10 for n in lengths)


def test_index_memory_is_linear_in_text_size():
    item = random_text(20_000, 1).encode()
    tracemalloc.start()
    ItemIndex(SearchItems([item], [range(1)], 0.1))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 * len(item)


def test_calibration_terminates_at_max_edit_rate():
    assert (
        walks_needed([random_text(12, n).encode()[:40] for n in range(8)], 0.33, 0.95)
        > 1
    )


def test_short_items_use_same_edit_threshold_as_long_items(spark):
    items = [
        (1, "Who wrote Emma?"),
        (2, "who"),
        (3, "WHO"),
        (4, "漢字"),
        (5, "?!"),
        BENCHMARK_ITEMS[6],
    ]
    cases = {
        "Who wrote Emma?": {1: 0, 2: 0, 3: 0},
        f"{BENCHMARK_ITEMS[6][1]} and WHO,\n wrote emma": {1: 0, 2: 0, 3: 0, 6: 0},
        "they asked “who wrote Emma” twice": {1: 0, 2: 0, 3: 0},
        "who wrote Elma": {1: 1, 2: 0, 3: 0},
        "who wrote Elsa": {2: 0, 3: 0},
        "這是漢字嗎": {4: 0},
        "the whole of it ?!": {2: 0, 3: 0},
        "": {},
    }
    assert matches(spark, list(enumerate(cases)), items) == dict(
        enumerate(cases.values())
    )
    assert matches(spark, [(1, "guess who"), (2, "w")], [(2, "w")]) == {
        1: {2: 0},
        2: {2: 0},
    }


def test_items_are_normalised_and_calibrated_on_executors(spark, monkeypatch):
    def require_task_context(func):
        def wrapper(*args):
            assert TaskContext.get()
            return func(*args)

        return wrapper

    for name in ("normalise", "walks_needed"):
        monkeypatch.setattr(
            decontamination, name, require_task_context(getattr(decontamination, name))
        )
    assert matches(spark, BENCHMARK_ITEMS[:2], BENCHMARK_ITEMS[:6]) == {
        0: {0: 0},
        1: {1: 0},
    }


def test_benchmark_over_index_size_limit_is_processed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 15_000)
    items = [*BENCHMARK_ITEMS[:6], (0, BENCHMARK_ITEMS[0][1].upper())]
    rows = [
        (1, " ".join(text for _, text in BENCHMARK_ITEMS[:6])),
        (2, BENCHMARK_ITEMS[3][1]),
        (3, None),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, items)
    )
    actual = dict(result_df.select("doc_id", "matches.item_id").collect())
    assert actual == {1: [0, 1, 2, 3, 4, 5], 2: [3], 3: []}


def test_empty_tables_and_single_item_batches(spark, monkeypatch):
    assert matches(spark, [], BENCHMARK_ITEMS[:1]) == {}
    assert matches(spark, BENCHMARK_ITEMS[:1], []) == {0: {}}
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 100)
    assert matches(spark, BENCHMARK_ITEMS[:2], BENCHMARK_ITEMS[:2]) == {
        0: {0: 0},
        1: {1: 0},
    }
