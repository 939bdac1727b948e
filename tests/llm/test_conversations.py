"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import conversations, turn_alignment
from tablegate.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from tests.llm.support import with_conflicting_columns
from tests.plain import group_by
from tests.support import assert_same_rows, create_df, get_physical_plan
from tests.test_lost_executors import simulate_executor_loss

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def min_cost_edit_script(
    turns: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and repaired turns for (role, text, fault) turns."""

    @cache
    def solve(position: int, prev_role: str) -> tuple | None:
        next_role = "a" if prev_role == "u" else "u"
        if position == len(turns):
            missing_roles = {"": "", "a": "", "u": "a", "s": "ua"}[prev_role]
            return (
                2 * len(missing_roles),
                "I" * len(missing_roles),
                tuple((ROLES[code], "") for code in missing_roles),
            )
        role, text, fault = turns[position]
        candidates = []
        # Try at most one insertion before a turn, since two in a row return to the same state.
        for n_inserted, state in ((0, prev_role), (1, next_role)):
            expected_role = "a" if state == "u" else "u"
            transitions = [(3, "D", state, ())]
            if fault in (None, "truncated"):
                transitions.append(
                    (
                        2 + bool(fault),
                        "R",
                        expected_role,
                        ((ROLES[expected_role], text),),
                    )
                )
                if role[:1] == expected_role or (role[:1] == "s" and not state):
                    transitions.append((bool(fault), "K", role[0], ((role, text),)))
            for cost, op, next_state, output in transitions:
                suffix_cost, suffix_script, suffix_turns = solve(
                    position + 1, next_state
                )
                output = ((ROLES[next_role], ""),) * n_inserted + output + suffix_turns
                candidates.append(
                    (
                        2 * n_inserted + cost + suffix_cost,
                        "I" * n_inserted + op + suffix_script,
                        output,
                    )
                )
        return min(candidates)

    for position, prev_role in product(range(len(turns), 0, -1), ("", "s", "u", "a")):
        solve(position, prev_role)
    return solve(0, "")


def reference_report(rows) -> tuple[list[tuple], dict]:
    """Return the expected report rows and the repaired turns for each conversation."""
    reports, repaired = [], {}
    for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items():
        conv_rows = sorted(
            (n is not None, n, role or "", text or "") for _, n, role, text in conv_rows
        )
        turns, seen = [], set()
        for _, _, role, text in conv_rows:
            stripped = text.strip(" \t\n\x0b\x0c\r")
            fault_flags = (
                not stripped,
                (role, text) in seen,
                stripped[-1:] not in (".", "!", "?"),
            )
            faults = [
                name
                for name, has_fault in zip(conversations.FAULT_TYPES, fault_flags)
                if has_fault
            ]
            turns.append((role, text, faults[0] if faults else None))
            seen.add((role, text))
        turn_numbers = {n for has_number, n, _, _ in conv_rows if has_number}
        role_pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        cost, edit_script, repaired[conv_id] = min_cost_edit_script(turns)
        transcript = "\n".join(map(":".join, repaired[conv_id]))
        reports.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *(
                    sum(turn[2] == name for turn in turns)
                    for name in conversations.FAULT_TYPES
                ),
                sum(pair not in ("su", "ua", "au") for pair in role_pairs),
                cost,
                edit_script,
                hashlib.sha256(transcript.encode()).hexdigest(),
            )
        )
    return reports, repaired


def make_conversation(
    conv_id: int | None, n_turns: int, noise: float, seed: int
) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for turn in range(n_turns):
        role = ROLES["ua"[turn % 2]]
        text = f"Line {turn}."
        if rng.random() < noise:
            role = rng.choice(
                ["user", "assistant", "system", "agent", "Tool", "", None]
            )
        if rng.random() < noise:
            text = rng.choice(
                [None, "", " \n", f"cut {turn}", "Again!", "Again!", "Why? \t"]
            )
        turn_number = rng.choice([None, turn - 1]) if rng.random() < noise / 3 else turn
        rows += [(conv_id, turn_number, role, text)] * rng.choices(
            [1, 0, 2], [2, noise, noise]
        )[0]
    return rows


def assert_repairs_match_reference(spark, rows):
    repairs_df = repair_conversations(
        with_conflicting_columns(create_df(spark, rows, SCHEMA).repartition(3))
    )
    expected_report, expected_turns = reference_report(rows)
    assert_same_rows(repair_report(repairs_df), expected_report)
    actual_turns = group_by(
        repaired_turns(repairs_df).sort("run", "step").collect(),
        lambda row: row.conv_id,
    )
    assert {
        conv_id: tuple(row[3:] for row in actual_turns[conv_id])
        for conv_id in expected_turns
    } == expected_turns
    return repairs_df, expected_report


def test_report_matches_hand_computed_edits(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 2, "assistant", "Hello."),
    ]
    rows += [*[(2, 0, "user", "Hi?")] * 2, (2, 3, "user", "Hel"), (2, 4, "user", "")]
    rows += [(3, 5, "assistant", "Alone."), (4, None, "system", "Alone.")]
    report_df = repair_report(repair_conversations(create_df(spark, rows, SCHEMA)))
    assert sorted(row[:-1] for row in report_df.collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 1, 1, 1, 3, 9, "KDRD"),
        (3, 0, 0, 0, 0, 0, 2, "IK"),
        (4, 0, 0, 0, 0, 0, 3, "D"),
    ]
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("Exchange") == 1
    )


def test_edge_case_and_noisy_conversations_match_exhaustive_search(spark):
    rows = [
        row
        for n in range(400)
        for row in make_conversation(n, n % 14, n % 5 / 6, seed=n)
    ]
    rows += make_conversation(None, 9, 0.3, seed=1) + make_conversation(
        -1, 100, 0.2, seed=2
    )
    rows += [
        (-2, 2**62, "user", "x" * 3_000_000),
        (-2, -5, "é", " "),
        (-3, None, None, None),
    ]
    assert_repairs_match_reference(spark, rows)


def test_skewed_conversation_is_repaired_in_chunks(spark, monkeypatch, shuffles_only):
    monkeypatch.setattr(conversations, "WHOLE_TURNS", 6)
    monkeypatch.setattr(conversations, "RUN_TURNS", 3)
    monkeypatch.setattr(conversations, "RUNS_PER_NODE", 8)
    rows = [
        row
        for n in range(60)
        for row in make_conversation(n, n % 30, n % 5 / 5, seed=n)
    ]
    rows += (
        make_conversation(None, 1_000, 0.3, seed=1) + [(-1, 1, "user", "Same.")] * 200
    )
    repairs_df, expected_report = assert_repairs_match_reference(spark, rows)
    simulate_executor_loss(spark)
    assert_same_rows(repair_report(repairs_df.repartition(5)), expected_report)


def test_gap_count_is_capped_at_bigint_max(spark):
    rows = [(1, -(2**63), "user", "Hi?"), (1, 2**63 - 1, "assistant", "Hello.")]
    rows += [
        (2, -1, "user", "Hi?"),
        (2, 0, "\n", "So."),
        (2, 2**63 - 1, "assistant", "Hello."),
    ]
    report_df = repair_report(repair_conversations(create_df(spark, rows, SCHEMA)))
    assert_same_rows(
        report_df.select("gaps", "illegal"), [(2**63 - 1, 0), (2**63 - 2, 2)]
    )


def test_empty_input(spark):
    assert (
        repair_report(repair_conversations(create_df(spark, [], SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize("length", range(5))
def test_short_role_sequences_get_lexicographically_first_min_cost_script(length):
    """Enumerate all edit scripts and check them against the grammar, without dynamic programming."""
    insertions = ["", "u", "a", "ua"]
    for sequence in map(
        "".join, product("suaU-" if length < 4 else "ua", repeat=length)
    ):
        scripts = [
            (2 * len(inserted), "I" * len(inserted), inserted)
            for inserted in insertions
        ]
        for code in sequence:
            penalty, transitions = code.isupper(), [(3, "D", "")]
            if code != "-":
                transitions += [
                    (penalty, "K", code.lower()),
                    (2 + penalty, "R", "u"),
                    (2 + penalty, "R", "a"),
                ]
            extended_scripts = (
                (
                    cost + op_cost + 2 * len(inserted),
                    ops + op + "I" * len(inserted),
                    roles + role + inserted,
                )
                for cost, ops, roles in scripts
                for (op_cost, op, role), inserted in product(transitions, insertions)
            )
            scripts = [
                script
                for script in extended_scripts
                if re.fullmatch("s?(ua)*u?", script[2])
            ]
        best_script = min(
            script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2])
        )
        _, ops, roles = zip((0, "", ""), *turn_alignment.edits(sequence))
        assert ("".join(ops), "".join(roles)) == best_script[1:], sequence


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("suuaaoSUAO-", min_size=1, max_size=6), min_size=1, max_size=6))
def test_chunked_edits_match_unchunked_edits(chunks):
    route_tables = [
        turn_alignment.routes(chunk, n == len(chunks) - 1)
        for n, chunk in enumerate(chunks)
    ]
    states = next(
        route.states
        for route in turn_alignment.chain_routes(route_tables)
        if route.states[0] == "^"
    )
    chunk_edits = map(turn_alignment.edits, chunks, states, states[1:])
    expected = turn_alignment.edits("".join(chunks))
    assert [step[1:] for steps in chunk_edits for step in steps] == [
        step[1:] for step in expected
    ]
