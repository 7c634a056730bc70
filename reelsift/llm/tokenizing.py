"""Encode text to token ids using a ``tokenizers`` file, with a cache so each distinct word is encoded only once.

A byte-level BPE tokenizer splits its input at word boundaries before applying merges. Pre-splitting at a subset of
those boundaries therefore produces the same ids and allows repeated words to be served from a cache.
"""

import codecs
import json
import os
import re
import string
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelsift.llm.batches import (
    to_large_binary_array,
    broadcast_object,
    get_utf8_buffer,
)
from reelsift.llm.words import WHITE_SPACE, build_byte_mask, classify_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Number of words cached per worker process (about 70 MB).
CACHE_WORDS = 600_000
_MAX_CACHED_LENGTH = 64

# A run of Latin-1 letters in UTF-8. The pre-tokenizer would not split it further, so it goes directly to the BPE model.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xC3[^\x97\xB7])++")
# Byte-to-Unicode mapping of byte-level vocabularies: printable bytes map to themselves, the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_IS_SPACE = build_byte_mask(WHITE_SPACE)
_IS_LETTER = build_byte_mask(string.ascii_letters)
_IS_PUNCTUATION = build_byte_mask(string.punctuation)
_IS_VISIBLE = build_byte_mask(string.ascii_letters + string.digits + string.punctuation)
# Leading bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_VISIBLE_START = _IS_VISIBLE | (np.arange(256) > 0xC2) & ~np.isin(
    np.arange(256), (0xE1, 0xE2, 0xE3)
)

# Split between two bytes if the first one's ``_PREV_BYTE_FLAGS`` and the second one's ``_NEXT_BYTE_FLAGS`` share a bit.
_PREV_BYTE_FLAGS = (_IS_VISIBLE + 2 * _IS_LETTER).astype(np.uint8)
_NEXT_BYTE_FLAGS = (_IS_SPACE + 2 * _IS_PUNCTUATION).astype(np.uint8)


class Encoder:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as plain text."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["special"] for token in config["added_tokens"])
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.LargeStringArray, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the per-text bounds."""
        data, text_bounds = get_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[1:-1] = classify_bytes(
                _PREV_BYTE_FLAGS, data[:-1]
            ) & classify_bytes(_NEXT_BYTE_FLAGS, data[1:])
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & classify_bytes(
                _IS_VISIBLE_START, data[1:]
            )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_large_binary_array(data, word_bounds).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_bounds = get_utf8_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        bounds = (
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), bounds[1:], eos_id
        ), bounds + np.arange(len(bounds))

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        # Evict the newest entries first (LIFO), since common words tend to be cached early.
        for _ in range(
            min(len(self._cache), len(self._cache) + len(cache_misses) - CACHE_WORDS)
        ):
            self._cache.popitem()
        apply_bpe = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for index in cache_misses:
            word = words[index]
            if self.by_word and _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in apply_bpe(
                        codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            else:
                ids = encode(word.decode(), add_special_tokens=False).ids
            encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= _MAX_CACHED_LENGTH:
                self._cache[word] = encoded[index]
        return encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder``, so that executors need no copy of the file and a worker's tasks share one cache.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment
    variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return broadcast_object(spark, Encoder(path.read_text(encoding="utf-8")))
