"""Vectorized tokenization of a batch of texts, and 64-bit hashing of tokens and n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelsift.llm.batches import (
    to_large_binary_array,
    lengths_to_bounds,
    get_utf8_buffer,
)

WHITE_SPACE = " \t\n\v\f\r"


def build_byte_mask(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a 256-entry mask that is true for the given ASCII characters and, optionally, all non-ASCII bytes."""
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    mask[128:] = beyond_ascii
    return mask


def classify_bytes(lookup_table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Map bytes through a table of 256 booleans or bytes. Several times faster than ``lookup_table[data]``."""
    return np.frombuffer(
        bytearray(data).translate(lookup_table.tobytes()), lookup_table.dtype
    )


_IS_NON_SPACE = ~build_byte_mask(WHITE_SPACE)
_IS_ALPHANUMERIC = build_byte_mask(
    string.ascii_letters + string.digits, beyond_ascii=True
)


class TokenizedTexts(NamedTuple):
    """Tokens of a batch of texts. ``starts`` and ``ends`` index into ``data``, and ``codes`` into ``vocabulary``."""

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.LargeStringArray

    def hashes(self, normalizer: str) -> np.ndarray:
        """Hash each token after applying the Arrow function ``normalizer``, e.g. ``ascii_lower`` or ``utf8_lower``."""
        normalized = (
            pc.call_function(normalizer, [self.vocabulary])
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
        )[self.codes]

    def spans(
        self, start_tokens: np.ndarray, stop_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index of each token range, and its start and end offsets in that text in code points."""
        start_tokens = np.asarray(start_tokens, np.int64)
        stop_tokens = np.asarray(stop_tokens, np.int64)
        text_indices = np.searchsorted(self.bounds, start_tokens, "right") - 1
        byte_offsets = np.stack(
            [
                self.text_bounds[text_indices],
                self.starts[start_tokens],
                self.ends[stop_tokens - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )
        return text_indices, start - text_start, end - text_start


def split_runs(
    data: np.ndarray, text_bounds: np.ndarray, byte_classes: np.ndarray
) -> TokenizedTexts:
    """Tokenize into maximal runs of bytes that share the same nonzero class."""
    in_token = byte_classes.astype(bool, copy=False)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    encoded = (
        to_large_binary_array(data[in_token], lengths_to_bounds(ends - starts))
        .view(pa.large_string())
        .dictionary_encode()
    )
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        data,
        text_bounds,
        bounds,
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def split_on_spaces(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Tokenize on ASCII whitespace."""
    data, bounds = get_utf8_buffer(texts)
    return split_runs(data, bounds, classify_bytes(_IS_NON_SPACE, data))


def split_on_punctuation(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Tokenize into alphanumeric runs. The only non-ASCII separators are U+0080-00BF and U+2000-2BFF."""
    data, bounds = get_utf8_buffer(texts)
    in_token = classify_bytes(_IS_ALPHANUMERIC, data)
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    in_token[two_byte_starts[:, None] + np.arange(2)] = False
    in_token[
        three_byte_starts[data[three_byte_starts + 1] < 0xB0, None] + np.arange(3)
    ] = False
    return split_runs(data, bounds, in_token)


def combine_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Compute sequence hashes from the hash of each prefix and the hash of its next token."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    return mixed + token_hashes


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first token index of every n-gram that does not cross a text boundary."""
    count = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = hashes[:count]
    is_valid = np.ones(count, bool)
    for offset in range(1, ngram_size):
        ngram_hashes = combine_hashes(ngram_hashes, hashes[offset : offset + count])
        crossing_starts = bounds - offset
        is_valid[
            crossing_starts[(crossing_starts >= 0) & (crossing_starts < count)]
        ] = False
    return ngram_hashes[is_valid], np.flatnonzero(is_valid)
