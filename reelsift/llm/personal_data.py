"""PII detection and masking using only SQL expressions, so text never leaves the JVM and is never shuffled.

Strict patterns detect unambiguous PII. Loose patterns generate many more candidate spans, which may overlap. Boosted
trees score each candidate on its format and context, and it is masked if its calibrated probability exceeds the
threshold for its kind.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.boosting import Forest, find_threshold_for_precision
from reelsift.llm.personal_candidates import (
    FEATURES,
    CANDIDATE_KINDS,
    LOOSE_PATTERNS,
    STRICT_PATTERNS,
    PiiPattern,
    features,
)
from reelsift.llm.span_sql import (
    encode_fixed_width,
    let,
    mask_spans,
    regex_match_spans,
    reach,
)

STRICT_KINDS = tuple(pattern.kind for pattern in STRICT_PATTERNS)

TREES, TREE_DEPTH = 50, 5

# One in this many examples is held out from training for calibration and threshold selection.
HOLDOUT_INTERVAL = 4


class PersonalDataModel(NamedTuple):
    """A boosted tree ensemble and the per-kind probability thresholds that candidates must exceed."""

    forest: Forest
    thresholds: dict[str, float]


def _add_pattern_matches(
    df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return a ``carried`` struct of passthrough columns, ``strict`` and ``loose`` matches, and fixed-width ``wide`` text."""

    def build_matches_sql(patterns: Sequence[PiiPattern]) -> str:
        match_arrays = (
            f"filter({regex_match_spans('text', regex, kind, hint)}, s -> {valid})"
            for kind, regex, hint, valid in patterns
        )
        return f"concat({', '.join(match_arrays)})"

    return (
        df.select(
            F.struct(*passthrough_columns).alias("carried"),
            F.expr("make_valid_utf8(coalesce(text, '')) AS text"),
        )
        .selectExpr("*", "text RLIKE '[0-9]' AS has_digit")
        .selectExpr(
            "carried",
            "text",
            f"{build_matches_sql(STRICT_PATTERNS)} AS strict",
            f"{build_matches_sql(LOOSE_PATTERNS)} AS loose",
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"if(size(loose) > 0, {encode_fixed_width('text')}, NULL) AS wide",
        )
    )


def build_labelled_candidates(examples: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``features`` of each candidate that is not contained in a strict match.

    ``draw`` is a hash of the example's text. The ``personal`` label is true if the candidate overlaps one of the
    example's ``spans`` by more than 90% of the longer of the two.
    """
    candidates = "filter(loose, s -> NOT exists(strict, t -> t.start <= s.start AND s.end <= t.end))"
    overlap_condition = "least(s.end, t.end) - greatest(s.start, t.start) > 0.9 * greatest(s.end - s.start, t.end - t.start)"
    return (
        _add_pattern_matches(examples, ["text", "spans"])
        .selectExpr("*", f"explode({candidates}) AS s")
        .selectExpr(
            "xxhash64(carried.text) AS draw",
            "s.start",
            "s.kind",
            f"{features('wide')} AS features",
            f"exists(carried.spans, t -> {overlap_condition}) IS TRUE AS personal",
        )
    )


def fit_personal_data_model(
    examples: DataFrame,
    sample_rows: int = 20_000,
    precision: float = 0.97,
    seed: int = 0,
) -> PersonalDataModel:
    """Train a model on rows of ``text`` and PII ``spans``, an array of ``start, end`` where null means no PII.

    Spark extracts candidates from all examples, and the model is fitted on at most ``sample_rows`` of them. Each
    kind uses the lowest threshold at which its held-out candidates reach ``precision``. A kind with no held-out
    positives is never predicted, so a model trained on no examples adds nothing to the strict matches.
    """
    sample_key = F.xxhash64(F.lit(seed), "draw", "start", "kind")
    sample = (
        build_labelled_candidates(examples)
        .orderBy(sample_key)
        .limit(sample_rows)
        .collect()
    )
    matrix = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.personal for row in sample], bool)
    kinds = np.array([row.kind for row in sample], str)
    is_holdout = np.array(
        [(row.draw + seed) % HOLDOUT_INTERVAL == 0 for row in sample], bool
    )
    forest = Forest.fit(
        matrix[~is_holdout], labels[~is_holdout], TREES, TREE_DEPTH
    ).calibrated(matrix[is_holdout], labels[is_holdout])
    probabilities = forest.probabilities(matrix)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in CANDIDATE_KINDS}
    thresholds = {
        kind: find_threshold_for_precision(probabilities[mask], labels[mask], precision)
        for kind, mask in holdout_masks.items()
    }
    return PersonalDataModel(forest, thresholds)


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``personal``, an array of ``kind, start, end, probability``.

    Offsets are in code points, with an exclusive end. Every valid match of ``STRICT_PATTERNS`` is included with
    probability 1. The model adds spans of other kinds unless they are contained in a span that is already included.
    Spans are sorted by start, then by kind in pattern order. A null or empty text has no spans. Each row is scanned
    independently and in full regardless of its id, so duplicate rows give duplicate results. Other columns are ignored.
    """

    def build_sortable_span(is_strict: bool, probability: str) -> str:
        precedence = (
            f"array_position(array{STRICT_KINDS}, s.kind)"
            if is_strict
            else f"{len(STRICT_PATTERNS) + 1}L"
        )
        return (
            f"struct(s.start AS start, {precedence} AS precedence, -s.end AS longest, -{probability} AS likeliest,"
            " s.end AS end, s.kind AS kind)"
        )

    probability = let("f", features("w"), model.forest.probability_sql("f"))
    threshold_entries = ", ".join(
        f"'{kind}', {threshold:.9f}D" for kind, threshold in model.thresholds.items()
    )
    scored_spans = let(
        "w", "wide", f"transform(loose, s -> {build_sortable_span(False, probability)})"
    )
    accepted_spans = (
        f"filter({scored_spans}, s -> -s.likeliest > map({threshold_entries})[s.kind])"
    )
    uncovered_spans = f"filter(spans, (s, n) -> s.precedence <= {len(STRICT_PATTERNS)} OR s.end > covered[n])"
    output_struct = "struct(s.kind AS kind, s.start AS start, s.end AS end, -s.likeliest AS probability)"
    return (
        _add_pattern_matches(
            docs, [name for name in keep if name.lower() != "personal"]
        )
        .selectExpr(
            "carried",
            f"sort_array(concat(transform(strict, s -> {build_sortable_span(True, '1D')}), {accepted_spans})) AS spans",
        )
        .selectExpr(
            "carried.*",
            f"transform({let('covered', reach('spans'), uncovered_spans)}, s -> {output_struct}) AS personal",
        )
    )


def mask_personal_data(
    docs: DataFrame, model: PersonalDataModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a tag such as ``<EMAIL>``. Null text stays null."""
    detected_df = find_personal_data(docs, model, list(dict.fromkeys([*keep, "text"])))
    return detected_df.withColumn(
        "text", F.expr(mask_spans("make_valid_utf8(text)", "personal"))
    )
