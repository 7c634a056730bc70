"""Detect license texts and notices: winnowing fingerprints select candidates, and banded alignment scores them.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum n-gram hash of every window of a template, so
any text that shares a full window of words with it hits the index. A hit also gives the template's start offset,
and the alignment searches only a band around that diagonal. A long insertion or deletion shifts the rest of an
occurrence to another diagonal, so hits in template order are also chained and scored as a single occurrence.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from reelsift.llm.alignment import EDIT_PENALTY, MATCH_SCORE, local_align, clusters
from reelsift.llm.batches import to_large_string_array, broadcast_object, map_texts
from reelsift.llm.license_templates import TEMPLATES, LicenseTemplate
from reelsift.llm.words import hash_ngrams, split_on_punctuation

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4
# Maximum number of words inserted or deleted between two fingerprints for an occurrence to stay in one band.
BAND_WORDS = 16
# Minimum fraction of a template's fingerprints that a passage must contain to be a candidate.
MIN_CANDIDATE_OVERLAP = 0.2
# The index is broadcast to every executor. This limit is several times the total size of all SPDX license texts.
MAX_TEMPLATE_CHARACTERS = 32 << 20

_MATCHES_SCHEMA = "licenses array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


def winnow(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the fingerprint positions: the rightmost minimum of each sliding window of ``window_size`` hashes."""
    windows = sliding_window_view(ngram_hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    words = split_on_punctuation(to_large_string_array(texts))
    return np.split(words.hashes("utf8_lower"), words.bounds[1:])[:-1]


def _chain_hits(hits: np.ndarray) -> Iterator[np.ndarray]:
    """Group (text position, template position) hits into collinear chains, one per occurrence.

    The gap penalty is capped at ``BAND_WORDS`` words. Skipping hits is also penalized, so a chain can skip a
    spurious hit but does not extend from one occurrence into the next.
    """
    last_hit_at = np.full(hits[:, 1].max() + 1, -1)
    predecessors = np.full(len(hits), -1)
    scores = np.full(len(hits), MATCH_SCORE * NGRAM_SIZE)
    for i, (text_pos, template_pos) in enumerate(hits.tolist()):
        candidates = last_hit_at[:template_pos]
        candidates = candidates[(candidates >= 0) & (hits[candidates, 0] < text_pos)]
        deltas = (hits[i] - hits[candidates]).T
        penalties = EDIT_PENALTY * np.minimum(
            abs(deltas[0] - deltas[1]), BAND_WORDS
        ) + MATCH_SCORE * (i - candidates - 1)
        totals = (
            scores[candidates]
            + MATCH_SCORE * np.minimum(deltas.min(axis=0), NGRAM_SIZE)
            - penalties
        )
        if totals.max(initial=0) > 0:
            predecessors[i], scores[i] = candidates[totals.argmax()], max(
                scores[i], totals.max()
            )
        last_hit_at[template_pos] = i
    visited = np.zeros(len(hits), bool)
    chain_ends = np.setdiff1d(np.arange(len(hits)), predecessors)
    for i in chain_ends[np.argsort(-scores[chain_ends], kind="stable")]:
        chain = []
        while i >= 0 and not visited[i]:
            chain.append(i)
            i = predecessors[i]
        visited[chain] = True
        yield hits[chain[::-1]]


def _compress_gaps(
    positions: np.ndarray, gap_indices: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the indices in [start, stop), with the gap after each ``positions[gap_indices]`` cut to ``BAND_WORDS``."""
    keep_mask = np.ones(stop - start, bool)
    for gap_start, gap_end in zip(
        positions[gap_indices] - start, positions[gap_indices + 1] - start
    ):
        keep_mask[
            gap_start + NGRAM_SIZE + BAND_WORDS // 2 : max(0, gap_end - BAND_WORDS // 2)
        ] = False
    return start + np.flatnonzero(keep_mask)


class _TemplateMatch(NamedTuple):
    """A word range that matches a template. ``merit`` is the alignment score minus the unmatched template word count.

    ``words`` holds the word positions the match covers: the whole range, excluding long insertions.
    """

    first: int
    stop: int
    template: int
    coverage: float
    merit: int
    words: np.ndarray


class LicenseIndex:
    """An inverted index that maps each fingerprint to its (template id, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "Too much template text for one index; scan with a part of the templates at a time"
            )
        self.names = [template.license for template in templates]
        self.words = _hash_words([template.text for template in templates])
        self.required = [
            set(hashes.tolist())
            for hashes in _hash_words([template.required for template in templates])
        ]
        self.proper_names = _hash_words([template.name for template in templates])
        self.postings, self.needed = defaultdict(list), []
        for template_id, word_hashes in enumerate(self.words):
            ngram_hashes, _ = hash_ngrams(
                word_hashes, np.array([0, len(word_hashes)]), NGRAM_SIZE
            )
            if not len(ngram_hashes):
                raise ValueError(
                    f"A template of {self.names[template_id]} has fewer than {NGRAM_SIZE} words"
                )
            # Use a smaller window for short notices so that they still get enough fingerprints.
            positions = winnow(
                ngram_hashes, min(WINNOW_WINDOW_SIZE, 1 + len(ngram_hashes) // 6)
            )
            self.needed.append(MIN_CANDIDATE_OVERLAP * len(positions))
            for pos in positions.tolist():
                self.postings[int(ngram_hashes[pos])].append((template_id, pos))
        self.present = np.zeros(1 << 20, bool)
        self.present[[fingerprint >> 44 for fingerprint in self.postings]] = True

    def names_it(self, template_id: int, words: np.ndarray) -> bool:
        """Check that the aligned words contain the template's required words, and its name as a contiguous phrase."""
        return (
            self.required[template_id].issubset(words.tolist())
            and self.proper_names[template_id].tobytes() in words.tobytes()
        )

    def _in_band(
        self,
        template_id: int,
        text: np.ndarray,
        low: int,
        high: int,
        min_coverage: float,
    ) -> Iterator[_TemplateMatch]:
        """Yield matches that start between ``low`` and ``high``: the best one first, then those on either side."""
        template = self.words[template_id]
        required = self.required[template_id]
        pending_ranges = [(max(0, low), high + len(template))]
        while pending_ranges:
            offset, end = pending_ranges.pop()
            passage = text[offset:end]
            if len(passage) < min_coverage * len(template) or not required.issubset(
                passage.tolist()
            ):
                continue
            score, num_matched, start, stop = local_align(
                template, passage, (low - offset, high - offset)
            )
            if num_matched >= min_coverage * len(template):
                pending_ranges += [(offset, offset + start), (offset + stop, end)]
                if self.names_it(template_id, passage[start:stop]):
                    net_score = score - (len(template) - num_matched)
                    indices = offset + np.arange(start, stop)
                    yield _TemplateMatch(
                        offset + start,
                        offset + stop,
                        template_id,
                        num_matched / len(template),
                        net_score,
                        indices,
                    )

    def _across_bands(
        self, template_id: int, text: np.ndarray, hits: np.ndarray, min_coverage: float
    ) -> Iterator[_TemplateMatch]:
        """Yield matches that span multiple bands, aligning each as a whole after compressing its long gaps."""
        template = self.words[template_id]
        for chain in _chain_hits(hits):
            text_positions, template_positions = chain.T
            diagonals = text_positions - template_positions
            if len(chain) < self.needed[template_id] or np.ptp(diagonals) <= BAND_WORDS:
                continue
            gap_indices = np.flatnonzero(abs(np.diff(diagonals)) > BAND_WORDS)
            end = min(len(text), diagonals[-1] + len(template) + BAND_WORDS)
            text_indices = _compress_gaps(
                text_positions, gap_indices, max(0, diagonals[0] - BAND_WORDS), end
            )
            template_indices = _compress_gaps(
                template_positions, gap_indices, 0, len(template)
            )
            score, num_matched, start, stop = local_align(
                template[template_indices], text[text_indices]
            )
            text_indices = text_indices[start:stop]
            if num_matched >= min_coverage * len(template) and self.names_it(
                template_id, text[text_indices]
            ):
                # Competing single-band matches are penalized for gaps of up to twice ``BAND_WORDS``, so do the same here.
                skipped = (
                    np.concatenate([np.diff(text_indices), np.diff(template_indices)])
                    - 1
                )
                net_score = (
                    score
                    - EDIT_PENALTY * int(np.minimum(skipped, BAND_WORDS).sum())
                    - (len(template) - num_matched)
                )
                yield _TemplateMatch(
                    int(text_indices[0]),
                    int(text_indices[-1]) + 1,
                    template_id,
                    num_matched / len(template),
                    net_score,
                    text_indices,
                )

    def _best_matches(
        self,
        text: np.ndarray,
        hits_by_template: dict[int, list[tuple]],
        min_coverage: float,
    ) -> list[_TemplateMatch]:
        """Return the best non-overlapping matches, given each template's (text position, template position) hits."""
        candidates = []
        for template_id, hit_pairs in hits_by_template.items():
            if len(hit_pairs) < self.needed[template_id]:
                continue
            hits = np.array(hit_pairs)
            diagonals = hits[:, 0] - hits[:, 1]
            if np.ptp(diagonals) > BAND_WORDS and all(
                word in text for word in self.required[template_id]
            ):
                candidates += self._across_bands(template_id, text, hits, min_coverage)
            for cluster in clusters(diagonals, BAND_WORDS):
                # A notice repeated many times forms one wide cluster, so process it one band at a time.
                for low in (
                    range(cluster[0], cluster[-1] + 1, 4 * BAND_WORDS)
                    if len(cluster) >= self.needed[template_id]
                    else ()
                ):
                    high = min(int(cluster[-1]), low + 4 * BAND_WORDS)
                    candidates += self._in_band(
                        template_id,
                        text,
                        low - BAND_WORDS,
                        high + BAND_WORDS,
                        min_coverage,
                    )
        covered, selected = np.zeros(len(text), bool), []
        for match in sorted(
            candidates,
            key=lambda match: (
                -match.merit,
                -match.coverage,
                match.template,
                match.first,
            ),
        ):
            if not covered[match.words].any():
                covered[match.words] = True
                selected.append(match)
        return sorted(selected)

    def scan(
        self, texts: pa.LargeStringArray, min_coverage: float
    ) -> list[list[tuple]]:
        """Return a list of (license, coverage, start, end) matches for each text."""
        words = split_on_punctuation(texts)
        word_hashes = words.hashes("utf8_lower")
        ngram_hashes, positions = hash_ngrams(word_hashes, words.bounds, NGRAM_SIZE)
        hit_indices = np.flatnonzero(self.present[ngram_hashes >> 44])
        rows = np.searchsorted(words.bounds, positions[hit_indices], "right") - 1
        hits_by_row = defaultdict(lambda: defaultdict(list))
        for row, ngram_hash, text_pos in zip(
            rows.tolist(),
            ngram_hashes[hit_indices].tolist(),
            (positions[hit_indices] - words.bounds[rows]).tolist(),
        ):
            for template_id, template_pos in self.postings.get(ngram_hash, ()):
                hits_by_row[row][template_id].append((text_pos, template_pos))

        selected = [
            (words.bounds[row] + match.first, words.bounds[row] + match.stop, match)
            for row, hits in hits_by_row.items()
            for match in self._best_matches(
                word_hashes[words.bounds[row] : words.bounds[row + 1]],
                hits,
                min_coverage,
            )
        ]
        matches_by_row = [[] for _ in range(len(texts))]
        if selected:
            word_starts, word_stops, matches = zip(*selected)
            for match, row, start, end in zip(
                matches, *words.spans(word_starts, word_stops)
            ):
                matches_by_row[row].append(
                    (self.names[match.template], match.coverage, start, end)
                )
        return matches_by_row


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``licenses``, an array of ``license, coverage, start, end`` in text order.

    ``coverage`` is the fraction of a template's words matched in order, ignoring case and punctuation; offsets are
    in code points. Overlapping matches are resolved by alignment score, then coverage, then template order. A license
    interrupted by other text counts as one match, and a notice well inside the inserted text is a separate match.
    Null or empty texts have no matches. Rows are scanned independently, regardless of their ids, with no shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The least coverage must be above 0 and at most 1")
    broadcast_index = broadcast_object(docs.sparkSession, LicenseIndex(templates))
    return map_texts(
        docs,
        lambda texts: [broadcast_index.value.scan(texts, min_coverage)],
        _MATCHES_SCHEMA,
        keep,
    )
