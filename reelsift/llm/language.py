"""Language identification with a byte-level bidirectional GRU.

Texts are split into fixed-size windows so that long and short texts can be batched together. The network predicts
language probabilities for every byte of every window, and these are mean-pooled over each document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm import adam
from reelsift.llm.batches import (
    to_large_string_array,
    lengths_to_bounds,
    map_texts,
    bounds_to_row_indices,
    get_utf8_buffer,
)
from reelsift.llm.corpus import sample_excerpt, prepare_join_side
from reelsift.llm.gru import PAD, Network

UNDETERMINED = "und"
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 1024
_TRAIN_BATCH_SIZE = 48


def _encode_windows(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Encode lowercased texts as padded byte windows, and return them with each window's source text index."""
    data, bounds = get_utf8_buffer(pc.utf8_lower(texts))
    lengths = np.diff(bounds)
    padded = np.insert(
        data.astype(np.int16), np.repeat(bounds[1:], -lengths % WINDOW_BYTES), PAD
    )
    return padded.reshape(-1, WINDOW_BYTES), bounds_to_row_indices(
        lengths_to_bounds(-(-lengths // WINDOW_BYTES))
    )


def _to_time_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, np.intp)


class LanguageModel(NamedTuple):
    """A language classifier: a network and the language for each of its label indices."""

    languages: list[str]
    network: Network | None

    def pool(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        windows, row_indices = _encode_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                sums,
                row_indices[batch],
                self.network.probabilities(_to_time_major(windows[batch]))
                .sum(axis=1)
                .T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def identify(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = self.pool(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def _stratified_sample(docs: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample one excerpt each from up to ``max_rows`` documents, roughly balanced by language where data allows."""
    labeled_df = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    excerpt = sample_excerpt(WINDOW_BYTES, seed)
    fallback_excerpt = (
        rf"regexp_extract(text, r'(?s)\p{{L}}.{{0,{WINDOW_BYTES - 1}}}', 0)"
    )
    return (
        labeled_df.join(prepare_join_side(labeled_df.groupBy("lang").count()), "lang")
        .withColumn("turn", F.expr(f"pmod(xxhash64({seed}, doc_id), count)"))
        .filter(rf"turn < {max_rows} AND text RLIKE r'\p{{L}}'")
        .selectExpr(
            "turn",
            "lang",
            rf"if({excerpt} RLIKE r'\p{{L}}', {excerpt}, {fallback_excerpt}) AS text",
        )
        .orderBy("turn", "lang", "text")
        .limit(max_rows)
        .toArrow()
    )


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 10_000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns using backpropagation through time.

    Training uses one window each from up to ``sample_rows`` documents, sampled by a hash of ``doc_id``.
    ``hidden_size`` is the hidden state size per direction. The defaults suit a handful of languages; for more, increase
    ``sample_rows``, ``hidden_size`` and ``steps``. Rows with a null language or no letters are ignored. If no rows
    remain, the model predicts ``und`` for every text.
    """
    sample = _stratified_sample(docs, sample_rows, seed)
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    windows, row_indices = _encode_windows(to_large_string_array(sample["text"]))
    windows = windows[np.searchsorted(row_indices, np.arange(len(sample)))]
    rng = np.random.default_rng(seed)
    network = Network.initial(hidden_size, len(languages), rng)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))

    def compute_gradients() -> Network:
        batch_indices = rng.choice(len(labels), _TRAIN_BATCH_SIZE, p=sampling_probs)
        # Randomly truncate some windows so the network also learns to classify texts of only a few words.
        lengths = rng.integers(4, 3 * WINDOW_BYTES, (len(batch_indices), 1))
        batch = np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], PAD)
        return network.gradients(_to_time_major(batch), labels[batch_indices])

    adam.adam_minimize(network, compute_gradients, steps, rate=0.05)
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language, returning ``keep_cols``, the predicted ``lang_pred`` and its ``score``.

    For a mixed-language text, the score approximates the fraction written in the dominant language. Null texts and
    texts with no letters get ``und`` with score 0. Ties are broken alphabetically. Rows are classified independently
    and without a shuffle, regardless of their ids.
    """
    return map_texts(docs, model.identify, "lang_pred string, score double", keep_cols)
