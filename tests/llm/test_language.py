import zlib

import numpy as np
import pytest

from reelsift.llm import language, queries
from reelsift.llm.batches import to_large_string_array
from reelsift.llm.gru import PAD, Network
from reelsift.session import create_small_df
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβγδεφγηικλμνοπρστυ")


def test_predicts_language_of_held_out_documents(spark):
    rows = {
        row.doc_id: row
        for row in queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    }
    labels = dict(
        query_duckdb(get_data_dir("sf0.01"), "SELECT doc_id, lang FROM documents")
    )
    assert rows.keys() == labels.keys() and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in rows.items()
                if row.held_out
            ]
        )
        > 0.97
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.initial(3, 2, rng))
    )
    symbols = np.array([[1, 2, 3, 1, 0], [2, 2, 0, PAD, PAD]]).T
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[labels, :, [0, 1]][symbols.T != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        direction = rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.initial(4, 3, np.random.default_rng(1))
    unpadded = network.probabilities(np.array([[5, 6, 7]]).T)
    padded = network.probabilities(
        np.array([[5, 6, 7, PAD], [5, 6, 9, PAD], [9, 6, 7, PAD]]).T
    )
    np.testing.assert_allclose(padded[:, :3, 0], unpadded[:, :, 0], rtol=1e-5)
    assert (
        not padded[:, 3].any()
        and len({padded[0, 1, window] for window in range(3)}) == 3
    )


def test_edge_case_rows_are_classified_on_full_text(spark):
    rows = [(doc_id, generate_text(30, doc_id), "la") for doc_id in range(200)]
    rows += [
        (doc_id, generate_text(30, doc_id).translate(TO_GREEK), "gr")
        for doc_id in range(9)
    ]
    rows += [
        (300, None, "xx"),
        (301, "123", "xx"),
        (302, "unlabelled", None),
        (None, generate_text(30, 1), "la"),
        rows[0],
    ]
    model = language.fit_language_model(
        with_conflicting_columns(create_small_df(spark, LABELLED_SCHEMA, rows)),
        sample_rows=40,
        steps=30,
    )
    assert model.languages == ["gr", "la"]
    mostly_greek = generate_text(5000, 1) + generate_text(20_000, 2).translate(TO_GREEK)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, mostly_greek),
        (None, generate_text(9, 3).upper()),
        (1, None),
    ]
    actual = collect_tuples(
        language.identify_languages(make_documents_df(spark, edge_cases), model)
    )
    assert [row[:2] for row in actual] == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "gr"),
        (None, "la"),
        (1, "und"),
    ]
    assert actual[0][2] == 0 and 0.8 < actual[3][2] < 0.92


def test_trains_on_text_whose_only_word_is_at_the_end(spark):
    rows = [(1, "1234 " * 2000 + "hello", "en"), (2, "5678 " * 2000 + "γειά", "gr")]
    labelled_df = create_small_df(spark, LABELLED_SCHEMA, rows)
    model = language.fit_language_model(labelled_df, steps=30)
    assert (
        model.identify(to_large_string_array(["hello", "γειά"]))[0].tolist()
        == model.languages
        == ["en", "gr"]
    )
    assert {
        row.lang_pred
        for row in language.identify_languages(labelled_df, model).collect()
    } <= {"en", "gr"}


def test_pooling_matches_byte_by_byte_reference_implementation():
    network = Network.initial(3, 4, np.random.default_rng(2))

    def iter_logits(direction, window):
        state = np.zeros(3)
        for byte in window:
            input_proj = network.inputs[direction][:, byte]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    def pool_probabilities(text):
        data, exp_logits = text.lower().encode(), []
        for start in range(0, len(data), language.WINDOW_BYTES):
            window = data[start : start + language.WINDOW_BYTES]
            exp_logits += list(
                np.exp(
                    np.add(
                        list(iter_logits(0, window)),
                        list(iter_logits(1, window[::-1]))[::-1],
                    )
                )
            )
        return np.mean([scores / scores.sum() for scores in exp_logits], axis=0)

    texts = [
        "A",
        generate_text(60, 1),
        "x" * language.WINDOW_BYTES,
        generate_text(30, 2).translate(TO_GREEK),
    ]
    actual = language.LanguageModel(list("abcd"), network).pool(
        to_large_string_array(texts)
    )
    np.testing.assert_allclose(actual, list(map(pool_probabilities, texts)), atol=1e-5)


def test_ties_resolve_to_first_language():
    network = Network.initial(3, 2, np.random.default_rng(0))
    network.outputs[:] = 0
    assert list(
        zip(
            *language.LanguageModel(["de", "en"], network).identify(
                to_large_string_array(["text"])
            )
        )
    ) == [("de", 0.5)]


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = language.fit_language_model(create_small_df(spark, LABELLED_SCHEMA, []))
    assert collect_tuples(
        language.identify_languages(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )
