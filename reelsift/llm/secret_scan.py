"""Detect credentials in text using regex patterns, plus a conditional random field (CRF) for what they miss."""

import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import crf
from reelsift.llm.batches import (
    make_record_batch_builder,
    to_large_string_array,
    map_texts,
)
from reelsift.llm.corpus import sample_excerpt, prefilter_by_ids
from reelsift.llm.secret_examples import plant
from reelsift.llm.secret_features import (
    FEATURE_COUNT,
    split_tokens,
    extract_token_features,
)
from reelsift.operators.arrays import to_values

# (kind, regex, minimum secret length). Each regex has one capture group, which holds the secret.
PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
TAGGED_KIND = "tagged"

EXCERPT_CHARACTERS = 160
# Longer examples are split into windows of this length with 50% overlap, so each secret is intact in at least one.
WINDOW_CHARACTERS = 2000


def find_pattern_spans(
    texts: pa.LargeStringArray, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    """Return ``(kind, start, end)`` for the leftmost non-overlapping matches of each pattern, per text.

    A span covers only the secret. With ``whole_matches``, it also includes the name the secret is assigned to.
    """
    spans = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind, pattern, min_length in PATTERNS:
        for row in np.flatnonzero(to_values(pc.match_substring_regex(texts, pattern))):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


def find_tagged_spans(
    texts: pa.LargeStringArray, model: crf.ChainModel
) -> Iterator[tuple[int, int, int]]:
    """Return ``(row index, start, end)`` for each run of tokens that the model tags as a single secret."""
    tokens = split_tokens(texts)
    tags = model.decode(extract_token_features(texts, tokens), tokens.bounds)
    is_secret = tags != crf.OUTSIDE
    continues = np.zeros(len(tags) + 1, bool)
    continues[1:-1] = is_secret[:-1] & (tags[1:] == crf.INSIDE)
    continues[tokens.bounds] = False
    first = np.flatnonzero(is_secret & ~continues[:-1])
    last = np.flatnonzero(is_secret & ~continues[1:])
    return zip(*(values.tolist() for values in tokens.spans(first, last + 1)))


def planted_examples(docs: DataFrame, rows: int = 4000, seed: int = 0) -> DataFrame:
    """Generate synthetic training examples for ``fit_secret_tagger`` by injecting secrets into document excerpts.

    Samples at most ``rows`` documents, reusing excerpts if there are fewer. The labelled spans are the injected
    secret and any ``PATTERNS`` matches in the excerpt. Rows with a null id are skipped, and empty input produces
    no examples.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_ids = (
        docs.select("doc_id")
        .filter("doc_id IS NOT NULL")
        .orderBy(sample_key)
        .limit(rows)
    )
    excerpts = (
        prefilter_by_ids(docs, sampled_ids)
        .select(
            sample_key.alias("draw"),
            F.expr(sample_excerpt(EXCERPT_CHARACTERS, seed)).alias("text"),
        )
        .orderBy("draw", "text")
        .limit(rows)
    )
    schema = "text string, spans array<struct<start: bigint, end: bigint>>"
    build_batch = make_record_batch_builder(schema)

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_texts = [
            text
            for batch in batches
            for text in to_large_string_array(batch["text"]).to_pylist()
        ]
        if not base_texts:
            return
        texts, spans = zip(
            *map(
                plant,
                itertools.cycle(base_texts),
                range(seed * rows, (seed + 1) * rows),
            )
        )
        matches = find_pattern_spans(to_large_string_array(texts))
        for text, labels, text_matches, base_text in zip(
            texts, spans, matches, itertools.cycle(base_texts)
        ):
            # Only label matches from the original excerpt: the patterns also match some harmless lines, such as
            # "token = next_token()".
            existing = [
                (start, end)
                for _, start, end in text_matches
                if text[start:end] in base_text
            ]
            labels[:0] = [
                (start, end)
                for start, end in existing
                if all(end <= a or b <= start for a, b in labels)
            ]
        yield build_batch([list(texts), list(spans)])

    return excerpts.repartition(1).mapInArrow(generate_examples, schema)


def _split_into_windows(examples: DataFrame) -> DataFrame:
    stride = WINDOW_CHARACTERS // 2
    window_spans = (
        f"filter(spans, s -> s.end > origin AND s.start < origin + {WINDOW_CHARACTERS})"
    )
    window_starts = f"explode(sequence(0, greatest(length(text) - {stride} - 1, 0), {stride})) AS origin"
    return (
        examples.filter("text IS NOT NULL")
        .selectExpr("text", "spans", window_starts)
        .selectExpr(
            f"substring(text, origin + 1, {WINDOW_CHARACTERS}) AS text",
            f"transform({window_spans}, s -> struct(s.start - origin AS start, s.end - origin AS end)) AS spans",
        )
    )


def fit_secret_tagger(
    examples: DataFrame, sample_rows: int = 4000, steps: int = 400, seed: int = 0
) -> crf.ChainModel:
    """Train a CRF tagger on rows of ``text`` and ``spans``, an array of ``start, end`` offsets in code points.

    Examples may be any length; they are split into windows, of which at most ``sample_rows`` are sampled. Null texts
    are skipped, and null ``spans`` means no secrets. A model trained on no examples tags nothing.
    """
    sample = (
        _split_into_windows(examples)
        .orderBy(F.xxhash64(F.lit(seed), "text"))
        .limit(sample_rows)
        .toArrow()
    )
    texts = to_large_string_array(sample["text"])
    tokens = split_tokens(texts)
    token_indices = np.arange(len(tokens.codes))
    _, starts, ends = tokens.spans(token_indices, token_indices + 1)
    tags = np.full(len(token_indices), crf.OUTSIDE)
    for row_tokens, spans in zip(
        np.split(token_indices, tokens.bounds[1:-1]), sample["spans"].to_pylist()
    ):
        for span in spans or ():
            span_tokens = row_tokens[
                (starts[row_tokens] < span["end"]) & (ends[row_tokens] > span["start"])
            ]
            tags[span_tokens] = crf.INSIDE
            tags[span_tokens[:1]] = crf.BEGIN
    return crf.fit_crf(
        extract_token_features(texts, tokens),
        tokens.bounds,
        tags,
        FEATURE_COUNT,
        steps,
        seed,
    )


def find_secrets(
    docs: DataFrame,
    model: crf.ChainModel,
    keep: Sequence[str] = ("doc_id",),
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``secrets``, an array of ``kind, start, end`` in code points.

    Every ``PATTERNS`` match is included. For an assignment, the span covers the value, or starts at the name if
    ``whole_matches`` is set. The model adds spans of kind ``tagged`` unless a pattern match already contains them.
    Spans are sorted by start, then by kind (``PATTERNS`` order, with ``tagged`` last).
    Null or empty texts have no secrets. Rows are scanned independently, without a shuffle and regardless of their ids.
    """

    def scan_batch(texts: pa.LargeStringArray) -> list:
        spans = find_pattern_spans(texts, whole_matches)
        for row, start, end in find_tagged_spans(texts, model):
            spans[row].append((TAGGED_KIND, start, end))
        return [[list(_drop_covered_tagged_spans(row_spans)) for row_spans in spans]]

    return map_texts(
        docs,
        scan_batch,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
        keep,
    )


def _drop_covered_tagged_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
