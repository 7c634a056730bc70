import itertools
import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelsift.llm import packing, queries, tokenizing
from reelsift.llm.batches import to_large_string_array
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,_7aZé語😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def make_encoder_and_reference(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizing.Encoder(tokenizer_json), lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.fixture(
    scope="module", params=[tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"]
)
def encoders(request):
    return make_encoder_and_reference(request.param)


@pytest.fixture(scope="module")
def ids_of():
    return make_encoder_and_reference(tokenizing.DEFAULT_TOKENIZER)[1]


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    loads = []
    for length in sorted(lengths, reverse=True):
        load = max((load for load in loads if load + length <= capacity), default=0)
        if load:
            loads.remove(load)
        loads.append(load + length)
    return sorted(loads)


def check_contiguous_and_get_lengths(placements):
    """Assert that the (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, bounds = encoder.encode(to_large_string_array(texts), 2)
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(bounds)
    ] == list(map(reference_encode, texts))


def test_word_cache_size_is_bounded(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 100)
    encoder, _ = make_encoder_and_reference(tokenizing.DEFAULT_TOKENIZER)
    for seed in [0, 1, 2, 3, 0, 3]:
        assert encoder.encode(to_large_string_array([generate_text(60, seed)]), 2)[
            0
        ].tolist() == ids_of(generate_text(60, seed))
    assert len(encoder._cache) <= 100


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_per_piece_packing(histogram):
    placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, num_pieces, first_sequence, per_sequence, offset in packing.plan_best_fit(
            histogram, 24
        )
        for i in range(num_pieces)
    ]
    assert check_contiguous_and_get_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_large_counts():
    counts = np.random.default_rng(0).integers(10**9, 10**11, 1024).tolist()
    assert len(packing.plan_best_fit(dict(enumerate(counts, 1)), 1024)) < 10_000


def test_packing_preserves_tokens_of_edge_case_documents(spark, ids_of):
    texts = {
        1: None,
        2: "",
        3: generate_text(20_000, 1),
        4: "a" + " a" * 30,
        5: "a" + " a" * 31,
        -6: "twice",
        2**62: "twice",
    }
    docs_df = make_documents_df(spark, [*texts.items(), (-6, "twice"), (None, "no id")])
    packed_df = packing.pack_pieces(packing.tokenize_and_split(docs_df, 32, 2), 32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.length == 32 or piece.piece == 0
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert [piece.length for piece in pieces if piece.doc_id in (4, 5)] == [32, 1, 32]


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(make_documents_df(spark, []), 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9 AS length"), 8
        )


def test_corpus_packing_matches_best_fit_decreasing(spark, ids_of):
    rows = collect_tuples(queries.packed_pieces(spark, get_data_dir("sf0.001")))
    expected = []
    for doc_id, text in query_duckdb(
        get_data_dir("sf0.001"), "SELECT doc_id, text FROM documents"
    ):
        ids = ids_of(text)
        for piece, (start, stop) in enumerate(
            itertools.pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected.append((doc_id, piece, start, stop - start, checksum))
    assert_same_rows([row[:5] for row in rows], expected)
    assert check_contiguous_and_get_lengths(
        (*row[5:], row[3]) for row in rows
    ) == best_fit_decreasing([row[3] for row in rows], 1024)
