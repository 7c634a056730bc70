"""Deterministic pseudonymization of personal data using SQL expressions.

A generic ``<EMAIL>`` placeholder loses who wrote to whom. A pseudonym such as ``<EMAIL:5f1c09d2b7e4a630>`` preserves
that across documents and runs, without a lookup table or a shuffle. It uses a keyed hash (HMAC-SHA-256, RFC 2104),
because unkeyed hashes of phone and card numbers can be brute-forced. Query plans and event logs expose the padded
key, so protect them as you would the key itself.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.personal_data import PersonalDataModel, find_personal_data
from reelsift.llm.span_sql import mask_spans

HEX_DIGITS = 16
MIN_KEY_BYTES = 16

# Separators are not significant in values of these kinds, so they are stripped before hashing.
ALPHANUMERIC_ONLY_KINDS = (
    "card",
    "phone",
    "payment",
    "telephone",
    "account",
    "identity",
)

# The SHA-256 block size, and the HMAC inner and outer pad bytes.
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def _hmac_sha256(key: bytes, message: str) -> str:
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in _PADS
    )
    return f"sha2(concat(X'{outer_key}', unhex(sha2(concat(X'{inner_key}', binary({message})), 256))), 256)"


def pseudonymize(
    docs: DataFrame,
    model: PersonalDataModel,
    key: bytes,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like ``mask_personal_data``, but map equal values to the same pseudonym under a given secret ``key``.

    Case is ignored, as are non-alphanumeric characters for ``ALPHANUMERIC_ONLY_KINDS``. Overlapping spans get the
    first span's pseudonym. Null text stays null, duplicate rows are preserved and other columns are ignored.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes.")

    def build_pseudonym(kind: str, value: str) -> str:
        normalized = f"lower(if({kind} IN {ALPHANUMERIC_ONLY_KINDS}, regexp_replace({value}, '[^0-9A-Za-z]+', ''), {value}))"
        return f"upper({kind}) || ':' || left({_hmac_sha256(key, normalized)}, {HEX_DIGITS})"

    detections = find_personal_data(docs, model, list(dict.fromkeys([*keep, "text"])))
    return detections.withColumn(
        "text", F.expr(mask_spans("make_valid_utf8(text)", "personal", build_pseudonym))
    )
