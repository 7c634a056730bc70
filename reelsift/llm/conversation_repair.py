"""Repair conversations so each is an optional system turn followed by pairs of user and assistant turns.

The valid role sequences form a finite automaton, and the minimum-cost edits are a shortest path through it (Wagner,
1974). Spark detects the faults and applies the edits; Python receives one letter per turn and never the text.
Multi-segment conversations are solved hierarchically: each segment is summarized as one step of state transitions,
the same search runs over those steps, and each segment is then repaired between the resulting boundary states.
"""

import functools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelsift.llm.conversations import segment_conversations, sha256_concat_by_key
from reelsift.llm.trails import Transition, compose_steps, find_min_cost_paths
from reelsift.session import materialize, sql

KEEP, REROLE, DELETE, INSERT = b"KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
# The state reached by the next user or assistant turn, and the role of the turn that leads to each state.
NEXT_STATE = {
    START: AFTER_USER,
    AFTER_SYSTEM: AFTER_USER,
    AFTER_USER: AFTER_ASSISTANT,
    AFTER_ASSISTANT: AFTER_USER,
}
ROLE_BY_STATE = {
    AFTER_SYSTEM: "system",
    AFTER_USER: "user",
    AFTER_ASSISTANT: "assistant",
}

# Number of segments, or groups of segments, combined in one search.
FAN_IN = 256

FAULT_COLUMNS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_COLUMNS, "illegal", "cost")

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_MOVES_SCHEMA = "array<struct<source: int, target: int, cost: bigint, symbol: int>>"
_PLAN_SCHEMA = "struct<cost: bigint, audit: string, turns: array<struct<place: int, role: string>>>"
_PLAN_CACHE_SIZE = 4096

_OPTIONAL_INSERT_MOVES = [
    move
    for state, next_state in NEXT_STATE.items()
    for move in (
        Transition(state, state, 0, None),
        Transition(state, next_state, EDIT_COSTS[INSERT], INSERT),
    )
]


def _build_moves(letter: str) -> list[Transition]:
    """Return the allowed transitions for a turn's letter code.

    ``s``, ``u``, ``a`` and ``o`` (other) are roles, uppercase if the turn is truncated. ``x`` is a turn that must be
    deleted, and ``$`` marks the end of the conversation.
    """
    if letter == "$":
        return [Transition(state, END, 0, None) for state in (START, AFTER_ASSISTANT)]
    moves = []
    if letter != "x":
        for source, target in [*NEXT_STATE.items(), (START, AFTER_SYSTEM)]:
            edit = KEEP if ROLE_BY_STATE[target][0] == letter.lower() else REROLE
            if edit == KEEP or target != AFTER_SYSTEM:
                moves.append(
                    Transition(
                        source,
                        target,
                        EDIT_COSTS[edit] + TRUNCATION_COST * letter.isupper(),
                        edit,
                    )
                )
    return moves + [
        Transition(state, state, EDIT_COSTS[DELETE], DELETE) for state in NEXT_STATE
    ]


_MOVES_BY_LETTER = {letter: _build_moves(letter) for letter in "suaoSUAOx$"}


def _build_steps(letters: str) -> list[list[Transition]]:
    return [
        step
        for letter in letters
        for step in (_OPTIONAL_INSERT_MOVES, _MOVES_BY_LETTER[letter])
    ]


def plan_edits(
    letters: str, source: int = START, target: int = END
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and turns of the minimum-cost repair.

    Each turn is a pair of its input row index (``None`` if inserted) and its new role (``None`` if unchanged).
    """
    cost, path = find_min_cost_paths(_build_steps(letters), source)[target]
    edits, turns, row_index = path.nodes(), [], 0
    for edit in edits:
        if edit.symbol != DELETE:
            turns.append(
                (
                    None if edit.symbol == INSERT else row_index,
                    None if edit.symbol == KEEP else ROLE_BY_STATE[edit.state],
                )
            )
        row_index += edit.symbol != INSERT
    return cost, bytes(edit.symbol for edit in edits).decode(), turns


def _deserialize_steps(steps: list[list[dict]]) -> list[list[Transition]]:
    return [[Transition(**move) for move in moves] for moves in steps]


def _decode_state_path(
    steps: list[list[dict]], source: int, target: int
) -> list[tuple[int, int]]:
    _, path = find_min_cost_paths(_deserialize_steps(steps), source)[target]
    return [(node.ancestors[0].state, node.state) for node in path.nodes()]


def _apply_row_udf(
    func: Callable, return_type: str, *columns: str, remember: int = 0
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        cached_func = functools.lru_cache(remember)(func)
        return pa.array(
            map(cached_func, *(array.to_pylist() for array in arrays)),
            arrow_type,
            size=len(arrays[0]),
        )

    return F.arrow_udf(apply, return_type)(*columns)


def _add_boundary_states(segments: DataFrame, moves: Column) -> DataFrame:
    """Add the ``source`` and ``target`` states of the minimum-cost repair to each ``segment`` of a conversation."""
    if segments.where("segment > 0").isEmpty():
        return segments.selectExpr("*", f"{START} AS source", f"{END} AS target")
    groups = materialize(
        segments.select("conv_id", "segment", moves.alias("moves"))
        .groupBy("conv_id", F.expr(f"segment DIV {FAN_IN} AS parent"))
        .agg(F.expr("sort_array(collect_list(struct(segment, moves))).moves AS steps"))
        .withColumnRenamed("parent", "segment")
    )
    solved_groups = _add_boundary_states(
        groups,
        _apply_row_udf(
            lambda steps: compose_steps(_deserialize_steps(steps)),
            _MOVES_SCHEMA,
            "steps",
        ),
    )
    state_path = _apply_row_udf(
        _decode_state_path,
        "array<struct<source: int, target: int>>",
        "steps",
        "source",
        "target",
    )
    boundary_states = solved_groups.select(
        "conv_id", "segment", F.posexplode(state_path)
    ).selectExpr("conv_id", f"segment * {FAN_IN} + pos AS segment", "col.*")
    return segments.join(boundary_states, ["conv_id", "segment"])


def _add_short_conversation_context(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "lag(struct(turn, role)) OVER (PARTITION BY conv_id ORDER BY position) AS previous",
        "min(position) OVER (PARTITION BY conv_id, role, text) AS first_seen",
    )


def _add_long_conversation_context(rows: DataFrame) -> DataFrame:
    return sql(
        """
        WITH hashed AS (SELECT *, sha2(text, 256) AS digest FROM $rows)
        SELECT * FROM hashed
        JOIN (
            SELECT conv_id, role, digest, min(position) AS first_seen FROM hashed GROUP BY ALL
        ) USING (conv_id, role, digest)
        LEFT JOIN (
            SELECT conv_id, position + 1 AS position, struct(turn, role) AS previous FROM $rows
        ) USING (conv_id, position)
        """,
        rows=rows,
    )


def _aggregate_segments(rows: DataFrame) -> DataFrame:
    """Detect faults and aggregate the turns into one row per segment.

    Input rows need ``previous`` (the preceding turn) and ``first_seen`` (the first position of the same role and text).
    """
    return sql(
        f"""
        WITH judged AS (
            SELECT *, left(role, 1) AS initial, right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1) AS ending,
                   CASE WHEN ending = '' THEN 'blank' WHEN first_seen < position THEN 'duplicate'
                        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault,
                   if(initial IN ('s', 'u', 'a'), initial, 'o') AS kind,
                   CASE WHEN fault IS NULL THEN kind WHEN fault = 'truncated' THEN translate(kind, 'suao', 'SUAO')
                        ELSE 'x' END AS letter
            FROM $rows
        )
        SELECT conv_id, segment,
               coalesce(sum(greatest(cast(turn AS decimal(20)) - previous.turn - 1, 0)), 0) AS gaps,
               {", ".join(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULT_COLUMNS)},
               count_if(left(previous.role, 1) || initial NOT IN ('su', 'ua', 'au')) AS illegal,
               sort_array(collect_list(struct(position, letter, role, text))) AS given,
               if(any(position = n_turns), '$', '') AS end_mark
        FROM judged GROUP BY conv_id, segment
        """,
        rows=rows,
    ).withColumn("letters", F.expr("array_join(given.letter, '') || end_mark"))


def _repair_segments(segments: DataFrame, is_single_segment: bool) -> DataFrame:
    plan = _apply_row_udf(
        plan_edits,
        _PLAN_SCHEMA,
        "letters",
        "source",
        "target",
        remember=_PLAN_CACHE_SIZE,
    )
    turn_sql = "struct(coalesce(t.role, given[t.place].role) AS role, coalesce(given[t.place].text, '') AS text)"
    return segments.withColumn("plan", plan).selectExpr(
        "conv_id",
        "segment",
        f"{is_single_segment} AS whole",
        *COUNT_COLUMNS[:-1],
        "plan.cost",
        "plan.audit",
        f"transform(plan.turns, t -> {turn_sql}) AS turns",
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, with minimum-cost edits.

    Returns one row per ``conv_id`` and ``segment``; ``whole`` is true for single-segment conversations. Each row has
    the repaired ``turns`` (``role``, ``text``), their ``cost``, and an ``audit`` string with one letter per edit:
    Keep, Rerole or Delete a row, or Insert an empty turn. Ties go to the lexicographically smallest audit string.

    The result also counts the faults found. An input row has at most one. A row that is ``blank``, or a ``duplicate``
    of an earlier role and text, is always deleted. A ``truncated`` row, which does not end in ``.``, ``!`` or ``?``,
    costs extra to keep. ``illegal`` counts invalid role transitions between adjacent rows, and ``gaps`` counts
    missing turn numbers.

    Roles are identified by their first character. A null role or text is treated as empty. Rows are ordered by turn
    (nulls first), then by role and text; a repeated row counts as a duplicate. Rows with a null ``conv_id`` are
    dropped, other columns are ignored, and empty input gives empty output.
    """
    normalized_turns = turns.selectExpr(
        "conv_id",
        "turn",
        *(
            f"make_valid_utf8(coalesce({name}, '')) AS {name}"
            for name in ("role", "text")
        ),
    )
    short_turns, long_turns = segment_conversations(
        normalized_turns, ["turn NULLS FIRST", "role", "text"]
    )
    short_segments = _aggregate_segments(
        _add_short_conversation_context(short_turns)
    ).selectExpr("*", f"{START} AS source", f"{END} AS target")
    if long_turns.isEmpty():
        return _repair_segments(short_segments, True)
    long_segments = materialize(
        _aggregate_segments(_add_long_conversation_context(long_turns))
    )
    long_segments = _add_boundary_states(
        long_segments,
        _apply_row_udf(
            lambda letters: compose_steps(_build_steps(letters)),
            _MOVES_SCHEMA,
            "letters",
        ),
    )
    return _repair_segments(short_segments, True).unionByName(
        _repair_segments(long_segments, False)
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into one row per turn, with turns numbered from 0."""
    return sql(
        """
        SELECT conv_id, coalesce(first_turn, 0) + place AS turn, repaired.role, repaired.text
        FROM $repairs
        LEFT JOIN (
            SELECT conv_id, segment, sum(length) OVER (PARTITION BY conv_id ORDER BY segment) - length AS first_turn
            FROM (SELECT conv_id, segment, size(turns) AS length FROM $repairs WHERE NOT whole)
        ) USING (conv_id, segment)
        LATERAL VIEW posexplode(turns) AS place, repaired
        """,
        repairs=repairs,
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return each conversation's counts, full ``audit`` string, and SHA-256 of its repaired ``role:text`` lines.

    Counts are capped at the maximum ``bigint``, which only the gaps between extreme turn numbers can exceed.
    """
    transcript_sql = "array_join(transform(turns, t -> t.role || ':' || t.text), '\\n')"
    short_report = repairs.where("whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", f"sha2({transcript_sql}, 256) AS sha256"
    )
    long_segments = repairs.where("NOT whole")
    long_totals = long_segments.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.expr(
            "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
        ),
    )
    segment_texts = long_segments.where("size(turns) > 0").selectExpr(
        "conv_id", "segment AS part", f"{transcript_sql} AS text"
    )
    return short_report.unionByName(
        long_totals.join(
            sha256_concat_by_key(segment_texts, "conv_id", "\n"), "conv_id", "left"
        )
    ).selectExpr(
        "conv_id",
        *(f"bigint(least({name}, {2**63 - 1})) AS {name}" for name in COUNT_COLUMNS),
        "audit",
        "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
    )
