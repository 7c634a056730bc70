"""Edit distance expressions and thresholds for typo-tolerant matching."""

MAX_EDITS = 2


def max_edits_for_word(word: str) -> str:
    """Return the allowed edit distance: 0 for up to two characters, 1 for three to five, and 2 for longer words."""
    return f"CASE WHEN length({word}) <= 2 THEN 0 WHEN length({word}) <= 5 THEN 1 ELSE {MAX_EDITS} END"


def delete_chars_at(word: str, i: str, j: str) -> str:
    """Delete the characters at 1-based positions ``i < j``. Position 0 means no deletion."""
    return f"concat(left({word}, {i} - 1), substr({word}, {i} + 1, {j} - {i} - 1), substr({word}, {j} + 1))"


def deletion_distance(left: tuple[str, str, str], right: tuple[str, str, str]) -> str:
    """Count the edits between two ``(word, i, j)`` deletion variants; null unless ``delete_chars_at`` makes them equal.

    Each deletion counts as one edit, but a deletion from each word can combine into a single edit: a substitution
    if both leave a gap at the same position, or a transposition if they remove the same character from opposite
    sides of the same neighbour. The minimum over all deletion variants equals ``osa_distance``, up to ``MAX_EDITS``.
    """
    (a, a_i, a_j), (b, b_i, b_j) = left, right
    a_first = (a_i, a_i)
    a_last = (a_j, f"{a_j} - least({a_i}, 1)")
    b_first = (b_i, b_i)
    b_last = (b_j, f"{b_j} - least({b_i}, 1)")

    def is_single_edit(a_deletion: tuple[str, str], b_deletion: tuple[str, str]) -> str:
        (a_pos, a_gap), (b_pos, b_gap) = a_deletion, b_deletion
        offset = f"(({b_gap}) - ({a_gap}))"
        return f"""int({a_pos} > 0 AND {b_pos} > 0 AND ({offset} = 0 OR (abs({offset}) = 1
            AND substr({a}, {a_pos}, 1) = substr({b}, {b_pos}, 1)
            AND substr({a}, {a_pos} + {offset}, 1) = substr({b}, {b_pos} - {offset}, 1))))"""

    num_deletions = " + ".join(f"least({pos}, 1)" for pos in (a_i, a_j, b_i, b_j))
    num_shared_edits = f"""greatest({is_single_edit(a_first, b_first)} + {is_single_edit(a_last, b_last)},
        {is_single_edit(a_first, b_last)}, {is_single_edit(a_last, b_first)})"""
    return f"if({delete_chars_at(*left)} = {delete_chars_at(*right)}, {num_deletions} - {num_shared_edits}, NULL)"


def _common_prefix_length(left: str, right: str) -> str:
    """Return the length of the common prefix of two strings, which must differ."""
    return f"int(array_position(zip_with(split({left}, ''), split({right}, ''), (x, y) -> x <=> y), false)) - 1"


def _strip_prefix_and_reverse(pairs: str) -> str:
    """Strip the common prefix of each pair ``(a, b)`` and reverse the rest. Apply twice to strip the suffix too."""
    return f"""transform({pairs}, pair -> transform(
        array({_common_prefix_length("pair.a", "pair.b")}),
        n -> struct(reverse(substr(pair.a, n + 1)) AS a, reverse(substr(pair.b, n + 1)) AS b))[0])"""


def osa_distance(left: str, right: str) -> str:
    """Compute the optimal string alignment distance over code points, exact up to ``MAX_EDITS`` and capped at 3.

    Spark's ``levenshtein`` counts an adjacent transposition as two edits rather than one. Once the common prefix and
    suffix are stripped, two edits can only be at the ends of the remainder, so transpositions are checked only there.
    """
    trimmed_pairs = _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(f"array(struct({left} AS a, {right} AS b))")
    )
    min_length = "least(length(core.a), length(core.b))"
    start_transposed = (
        f"{min_length} >= 2 AND left(core.a, 2) = reverse(left(core.b, 2))"
    )
    end_transposed = (
        f"{min_length} >= 2 AND right(core.a, 2) = reverse(right(core.b, 2))"
    )

    def inner_distance(skip_start: int, skip_end: int) -> str:
        a, b = (
            f"substr(core.{side}, {skip_start + 1}, length(core.{side}) - {skip_start + skip_end})"
            for side in "ab"
        )
        return f"levenshtein({a}, {b}, {MAX_EDITS})"

    return f"""CASE levenshtein({left}, {right}, {2 * MAX_EDITS})
        WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN -1 THEN 3
        ELSE transform({trimmed_pairs}, core -> CASE
            WHEN {start_transposed} AND {inner_distance(2, 0)} = 0 THEN 1
            WHEN {inner_distance(0, 0)} = 2
              OR ({start_transposed} AND {inner_distance(2, 0)} = 1)
              OR ({end_transposed} AND {inner_distance(0, 2)} = 1)
              OR ({start_transposed} AND {end_transposed} AND {min_length} >= 4 AND {inner_distance(2, 2)} = 0) THEN 2
            ELSE 3 END)[0]
        END"""


def edit_similarity(distance: str, left: str, right: str) -> str:
    """Return one minus the edit distance normalised by the length of the shorter word."""
    return f"(1 - {distance} / least(length({left}), length({right})))"
