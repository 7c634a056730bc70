"""Tokenization and feature extraction for the secret tagger: token shape, neighbouring tokens and document type."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.llm.batches import bounds_to_row_indices, row_sums, get_utf8_buffer
from reelsift.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    build_byte_mask,
    classify_bytes,
    split_runs,
)
from reelsift.operators.arrays import to_values

# A token is a run of characters that can appear in a key, or a run of a single punctuation character.
_TOKEN_CLASSES = np.select(
    [
        build_byte_mask(WHITE_SPACE),
        build_byte_mask(
            string.ascii_letters + string.digits + "_+/-", beyond_ascii=True
        ),
    ],
    [0, 255],
    np.arange(256),
).astype(np.uint8)

_SMALL, _CAPITAL, _DIGIT, _JOINER, _NOT_HEX, _OTHER = (1 << bit for bit in range(6))
_CHARACTER_FLAGS = (
    _SMALL * build_byte_mask(string.ascii_lowercase)
    + _CAPITAL * build_byte_mask(string.ascii_uppercase)
    + _DIGIT * build_byte_mask(string.digits)
    + _JOINER * build_byte_mask("_+/-")
    + _NOT_HEX * ~build_byte_mask(string.hexdigits + "-")
    + _OTHER * ~build_byte_mask(string.ascii_letters + string.digits + "_+/-")
).astype(np.uint8)
_LENGTH_BUCKET_EDGES = (2, 4, 6, 8, 12, 16, 20, 32)

# Context keywords: credential names, authentication schemes, non-secret names, linking words and PEM delimiters.
_KEYWORD_PATTERNS = (
    r"pass(word|wd|phrase)?$|pwd$",
    r"(secret|token|credentials?|key)$",
    r"^(bearer|basic)$",
    r"^(commit|checksum|digest|sha\d*|md5|version|user(name)?|name|host|path|file|(uu)?id)$|[_-]id$",
    r"^(is|was|to)$",
    r"^-----|-----$",
)
_PUNCTUATION_MARKS = "=:\"'@.,;&$<("
# Key prefixes used by well-known services.
_KEY_PREFIX_PATTERN = r"^(gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(live|test)_|sk-|AIza|A[KS]IA|eyJ|npm_|hf_)\S{10}"

_PLAIN, _NUMBER, _MIXED, _RANDOM, _PREFIXED, _MARK = _LOOKS = range(6)
_NUM_ROLES = len(_LOOKS) + len(_KEYWORD_PATTERNS) + len(_PUNCTUATION_MARKS) + 1
_NUM_SHAPES = 2 * _OTHER * (len(_LENGTH_BUCKET_EDGES) + 1)
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
_TEMPLATE_SIZES = (
    _NUM_SHAPES,
    4 * _NUM_ROLES,
    _NUM_ROLES**2,
    *(len(_LOOKS) * _NUM_ROLES for _ in _NEIGHBOUR_OFFSETS),
    len(_LOOKS) * 8,
)
FEATURE_COUNT = sum(_TEMPLATE_SIZES)


def split_tokens(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Split texts into tokens for tagging."""
    data, bounds = get_utf8_buffer(texts)
    return split_runs(data, bounds, classify_bytes(_TOKEN_CLASSES, data))


def _matches_regex(values: pa.LargeStringArray, pattern: str) -> np.ndarray:
    return to_values(pc.match_substring_regex(values, pattern))


def _classify_tokens(
    vocabulary: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct token's fine-grained shape, coarse category and role as a context token."""
    data, bounds = get_utf8_buffer(vocabulary)
    char_flags = classify_bytes(_CHARACTER_FLAGS, data)
    lengths = np.diff(bounds)
    flags = np.bitwise_or.reduceat(char_flags, bounds[:-1]).astype(np.int16)
    class_transitions = (
        np.diff(char_flags & (_SMALL | _CAPITAL | _DIGIT), prepend=np.uint8(0)) != 0
    )
    class_transitions[bounds[:-1]] = False
    high_transition_rate = (lengths >= 12) & (
        row_sums(class_transitions, bounds) >= 0.34 * lengths
    )
    has_letters = flags & (_SMALL | _CAPITAL) > 0
    has_digits = flags & _DIGIT > 0
    is_punctuation = (data[bounds[:-1]] < 128) & ~has_letters & ~has_digits
    conditions = {
        _MARK: is_punctuation,
        _PREFIXED: _matches_regex(vocabulary, _KEY_PREFIX_PATTERN),
        _RANDOM: high_transition_rate & has_letters & (flags < _OTHER),
        _MIXED: has_letters & has_digits,
        _NUMBER: has_digits,
    }
    categories = np.select(list(conditions.values()), list(conditions), _PLAIN).astype(
        np.int16
    )

    roles = categories.copy()
    for role, mark in enumerate(
        _PUNCTUATION_MARKS.encode(), start=len(_LOOKS) + len(_KEYWORD_PATTERNS)
    ):
        roles[data[bounds[:-1]] == mark] = role
    keyword_indices = np.flatnonzero(
        _matches_regex(vocabulary, "(?i)" + "|".join(_KEYWORD_PATTERNS))
    )
    for role, pattern in enumerate(_KEYWORD_PATTERNS, start=len(_LOOKS)):
        roles[
            keyword_indices[
                _matches_regex(vocabulary.take(keyword_indices), f"(?i){pattern}")
            ]
        ] = role
    return (
        flags
        + 2
        * _OTHER
        * np.searchsorted(_LENGTH_BUCKET_EDGES, lengths, "right").astype(np.int16),
        categories,
        roles,
    )


def _compute_document_flags(
    texts: pa.LargeStringArray, tokens: TokenizedTexts, categories: np.ndarray
) -> np.ndarray:
    """Return three bit flags per text: many assignments, many random-looking tokens, and contains a private key."""
    token_counts = np.diff(tokens.bounds)
    has_many_assignments = (
        row_sums(build_byte_mask("=:")[tokens.data[tokens.starts]], tokens.bounds)
        > token_counts / 12
    )
    has_many_random_tokens = (
        row_sums(categories == _RANDOM, tokens.bounds) > token_counts / 12
    )
    return (
        has_many_assignments
        + 2 * has_many_random_tokens
        + 4 * _matches_regex(texts, "PRIVATE KEY-----")
    ).astype(np.int16)


def extract_token_features(
    texts: pa.LargeStringArray, tokens: TokenizedTexts
) -> np.ndarray:
    """Return one feature index, below ``FEATURE_COUNT``, for each feature template and token."""
    shapes, categories, roles = (
        values[tokens.codes] for values in _classify_tokens(tokens.vocabulary)
    )
    row_indices = bounds_to_row_indices(tokens.bounds)
    padding = max(map(abs, _NEIGHBOUR_OFFSETS))
    positions = np.arange(len(roles)) + padding * (row_indices + 1)
    padded_roles = np.full(
        len(roles) + padding * (len(texts) + 1), _NUM_ROLES - 1, np.int16
    )
    padded_roles[positions] = roles
    neighbours = {
        offset: padded_roles[positions + offset] for offset in _NEIGHBOUR_OFFSETS
    }
    is_adjacent = np.zeros(len(roles) + 1, np.int16)
    is_adjacent[1:-1] = tokens.starts[1:] == tokens.ends[:-1]
    is_adjacent[tokens.bounds] = 0
    templates = [
        shapes,
        4 * roles + 2 * is_adjacent[:-1] + is_adjacent[1:],
        _NUM_ROLES * neighbours[-1] + neighbours[1],
        *(_NUM_ROLES * categories + role for role in neighbours.values()),
        8 * categories
        + _compute_document_flags(texts, tokens, categories)[row_indices],
    ]
    return (
        np.stack(templates)
        + np.cumsum((0, *_TEMPLATE_SIZES[:-1]), dtype=np.int16)[:, None]
    )
