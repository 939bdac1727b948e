"""The tries reach every text within a search's edits. The typos are made up for the tests."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablegate.kernels import tries
from tablegate.kernels.strings import EditBudget
from tablegate.kernels.tries import TrieForest
from tablegate.operators import text_index
from tablegate.operators.text_index import TextIndex
from tests import plain
from tests.support import create_df

WORDS = st.text("abé\U0001f691", max_size=9)
EDIT_BUDGET_20_PERCENT = EditBudget(Fraction(1, 5), substitutes=True)


def indel_distance(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[-1])
            )
    return len(a) + len(b) - 2 * row[-1]


def add_typos(rng: random.Random, text: str, count: int) -> str:
    for pos in rng.sample(range(len(text)), min(count, len(text))):
        text = (
            text[:pos]
            + rng.choice(["", "k", "k" + text[pos : pos + 1]])
            + text[pos + 1 :]
        )
    return text


def build_index(spark, texts: list[str]) -> TextIndex:
    entries_df = create_df(spark, enumerate(texts), "id long, text string")
    return TextIndex.of(entries_df.withColumn("block", lit("town")))


def make_probes_df(spark, texts: list[str], edits: int):
    rng = random.Random(edits)
    rows = {("town", add_typos(rng, text, edits), edits) for text in texts}
    return create_df(spark, sorted(rows), "block string, text string, edits int")


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.sets(WORDS, min_size=1, max_size=30),
    wanted=WORDS,
    edits=st.integers(1, 5),
    substitutes=st.booleans(),
    choices=st.data(),
)
def test_forward_or_reverse_trie_finds_every_match(
    texts, wanted, edits, substitutes, choices
):
    prefix_len = choices.draw(st.integers(0, len(wanted)))
    prefix_edits = choices.draw(st.integers(0, edits - 1))
    rows = [{"tree": ">", "key": text, "text": text} for text in texts]
    rows += [{"tree": "<", "key": text[::-1], "text": text} for text in texts]
    searches = pa.table(
        {
            "tree": [">", "<", "absent"],
            "key": [wanted, wanted[::-1], wanted],
            "edits": [edits] * 3,
            "lead": [prefix_len, len(wanted) - prefix_len, 0],
            "lead_edits": [prefix_edits, edits - 1 - prefix_edits, 0],
        }
    )
    forest = TrieForest(pa.Table.from_pylist(rows))
    batches = forest.reached(searches, EditBudget(Fraction(1), substitutes))
    candidates = {
        text
        for _, row_idx in batches
        for text in forest.rows["text"].take(row_idx).to_pylist()
    }
    distance = plain.levenshtein if substitutes else indel_distance
    assert {text for text in texts if distance(wanted, text) <= edits} <= candidates


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(rows=st.sets(st.tuples(st.sampled_from("xxxy"), WORDS), min_size=1, max_size=30))
def test_page_prefixes_cover_every_key(rows):
    prefixes = (
        TrieForest(pa.table(list(zip(*rows)), ["tree", "key"])).stems().to_pylist()
    )
    for tree, key in rows:
        assert any(
            prefix["tree"] == tree and key.startswith(prefix["key"])
            for prefix in prefixes
        )


def test_candidates_are_independent_of_traversal_batch_size(
    monkeypatch, spark, many_names
):
    index = build_index(spark, many_names[:300])
    searches = index.searches(make_probes_df(spark, many_names[:20], 3)).toArrow()

    def find_candidate_pairs() -> set:
        batches = TrieForest(index.pages.toArrow()).candidates(
            searches, EDIT_BUDGET_20_PERCENT
        )
        return {
            pair for search_idx, row_idx in batches for pair in zip(search_idx, row_idx)
        }

    expected = find_candidate_pairs()
    monkeypatch.setattr(tries, "STEP_CELLS", 50)
    assert len(expected) >= 20 and find_candidate_pairs() == expected


@pytest.mark.parametrize("edits", [1, 3])
def test_probe_cost_less_than_doubles_when_block_size_quadruples(
    spark, many_names, edits
):
    probes_df = make_probes_df(spark, many_names[:500], edits)
    avg_steps = []
    for block_size in (2_500, 10_000, 40_000):
        index = build_index(spark, many_names[:block_size])
        forest = TrieForest(index.pages.toArrow())
        list(
            forest.candidates(
                index.searches(probes_df).toArrow(), EDIT_BUDGET_20_PERCENT
            )
        )
        avg_steps.append(forest.steps / 500)
    assert (
        avg_steps[1] < 2 * avg_steps[0] and avg_steps[2] < 2 * avg_steps[1]
    ), avg_steps


def test_probe_is_routed_to_few_pages_of_large_block(spark, monkeypatch, many_names):
    monkeypatch.setattr(text_index, "PAGE_ROWS", 500)
    index = build_index(spark, many_names[:20_000])
    probes_df = make_probes_df(spark, many_names[:300], 1)
    assert index.n_pages == 80
    assert (
        index.routed(index.searches(probes_df), EDIT_BUDGET_20_PERCENT).count()
        < 300 * 8
    )
    candidate_ids = {
        row.id_b
        for row in index.candidates(probes_df, EDIT_BUDGET_20_PERCENT).collect()
    }
    assert candidate_ids >= {
        entry_id for entry_id, name in enumerate(many_names[:300]) if len(name) > 5
    }


def test_anagrams_are_filtered_out_of_candidates():
    rng, name = random.Random(2), "bacedifogulamenipo"
    keys = ["posto " + "".join(rng.sample(name, len(name))) for _ in range(100)]
    forest = TrieForest(
        pa.table({"tree": [">"] * 101, "key": [*keys, f"posto {name[1:]}"]})
    )
    search = {
        "tree": ">",
        "key": f"posto {name}",
        "edits": 7,
        "lead": 0,
        "lead_edits": 7,
    }
    batches = forest.candidates(pa.Table.from_pylist([search]), EDIT_BUDGET_20_PERCENT)
    candidates = [
        key
        for _, row_idx in batches
        for key in forest.rows["key"].take(row_idx).to_pylist()
    ]
    assert candidates == [f"posto {name[1:]}"]
