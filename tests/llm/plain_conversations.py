"""Brute-force reference implementations of the conversation operators, and synthetic test data generators."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from reelsift.llm.corpus import SCHEMAS
from reelsift.session import create_small_df
from tests.llm.helpers import with_conflicting_columns

WHITESPACE = " \t\n\x0b\x0c\r"


def make_conversations_df(spark, rows):
    df = with_conflicting_columns(
        create_small_df(spark, SCHEMAS["conversations"], rows).coalesce(3)
    )
    return df.selectExpr(
        "*",
        *(
            f"'other' AS {name}"
            for name in ("position", "segment", "key", "depth", "cost")
        ),
    )


def generate_conversation_rows(lengths, seed, roles, texts):
    """Generate shuffled rows for one conversation per length, with gaps in the turn numbers."""
    rng = random.Random(seed)
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id, length in enumerate(lengths, -3)
        for turn in rng.sample(range(-2, 2 * length), length)
    ]
    rng.shuffle(rows)
    return rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows):
    """Map each non-null conversation ID to its sorted (turn, role, text) tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def find_turn_faults(turns):
    def classify_turn(position, role, text):
        if not text.strip(WHITESPACE):
            return "blank"
        if (role, text) in turns[:position]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [classify_turn(position, *turn) for position, turn in enumerate(turns)]


def _candidate_edits(turn, fault):
    role, text = turn
    yield 2, "D", ()
    if fault in (None, "truncated"):
        penalty = 5 if fault else 0
        yield penalty, "K", ((role, text),)
        yield from (
            (1 + penalty, "R", ((new_role, text),))
            for new_role in ("user", "assistant")
        )


def _role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_best_repair(turns, exhaustive):
    """Return the (cost, audit, repaired turns) of the minimum-cost repair.

    Unless ``exhaustive``, each step keeps only the best candidate per last role, breaking ties on the full audit.
    """
    placeholders = [(), *itertools.permutations([("user", ""), ("assistant", "")], 1)]
    placeholders += itertools.permutations([("user", ""), ("assistant", "")])
    inserts = [
        (5 * len(new_turns), "I" * len(new_turns), new_turns)
        for new_turns in placeholders
    ]
    steps = [
        step
        for pair in zip(turns, find_turn_faults(turns))
        for step in (inserts, list(_candidate_edits(*pair)))
    ]
    repairs = [(0, "", ())]
    for step in [*steps, inserts]:
        repairs = [
            tuple(acc + delta for acc, delta in zip(repair, edit))
            for repair in repairs
            for edit in step
        ]
        repairs = [
            repair
            for repair in repairs
            if re.fullmatch("s?(ua)*u?", _role_initials(repair[2]))
        ]
        repairs = [repair for repair in repairs if repair[0] <= 2 * len(turns)]
        if not exhaustive:
            repairs = list(
                {
                    _role_initials(repair[2][-1:]): repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def expected_repair_row(conv_id, rows, exhaustive=False):
    """Return the expected repair report row for one conversation."""
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    cost, audit, repaired = find_best_repair(turns, exhaustive)
    return (
        conv_id,
        (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        ),
        *(
            find_turn_faults(turns).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            _role_initials(pair) not in ("su", "ua", "au")
            for pair in itertools.pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def expected_trie_rows(sequences):
    """Return the expected trie report rows, given a dict of conversation ID to a list of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        rows.append(
            (
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                child_counts[node],
                sum(not child_counts[other] for other in subtree),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                    for other in subtree
                    if other
                ),
                sha256(
                    ",".join(
                        str(conv_id)
                        for conv_id in ids
                        if len(sequences[conv_id]) == len(node)
                    )
                ),
            )
        )
    return rows
