"""Detect benchmark items in a training corpus, including edited copies, using seed-and-extend alignment.

A *seed* is three words: two adjacent words, plus either the next word or the one after it. Contiguous and gapped seeds
use the same hash, so a seed tolerates one substituted, inserted or deleted word, and a copy is detected even if it
shares no contiguous trigram with the item.

A single pass over the corpus joins occurrences of benchmark seeds to their items, and Smith-Waterman alignment scores
the surrounding passages. Only candidate texts are shuffled, and the benchmark can be of any size.

Matching relies on rare seeds; otherwise a common phrase such as "which of the following" would pair every document
containing it with every item containing it. Seed frequency is measured over benchmark items, not the corpus: leaked
copies make their own seeds frequent in the corpus, which would hide the most heavily leaked items. Each document's
result is therefore independent of the other documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.alignment import (
    EDIT_PENALTY,
    MATCH_SCORE,
    Alignment,
    local_align,
    clusters,
)
from reelsift.llm.batches import (
    make_record_batch_builder,
    to_large_string_array,
    lengths_to_bounds,
    flat_map_texts,
    iter_text_slices,
)
from reelsift.llm.corpus import (
    build_hash_filter,
    prepare_join_side,
    deduplicate_by_id,
    prefilter_by_ids,
)
from reelsift.llm.words import combine_hashes, split_on_punctuation
from reelsift.session import materialize, sql

# Number of words spanned by a contiguous seed and by a gapped seed.
SEED_NGRAM_SIZES = (3, 4)
# A passage is aligned with an item if it contains this many of the item's seeds, or all of them if there are fewer.
SEEDS_PER_PASSAGE = 2
# A seed is rare if it occurs in at most this many items.
RARE_SEED_MAX_ITEMS = 8
_ITEMS_PER_ROW = 256

_ALIGNMENTS_SCHEMA = "doc_id bigint, item_id bigint, item_words int, points int, matched_words int, start bigint, end bigint"


def _compute_seeds(
    hashes: np.ndarray, bounds: np.ndarray, span: int, seed_filter: Callable | None
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and word position of each seed spanning ``span`` words, given the word hashes."""
    last_hashes = hashes[span - 1 :]
    seeds = combine_hashes(
        combine_hashes(hashes[: len(last_hashes)], hashes[1 : len(last_hashes) + 1]),
        last_hashes,
    )
    positions = (
        np.flatnonzero(seed_filter(seeds)) if seed_filter else np.arange(len(seeds))
    )
    row_indices = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + span <= bounds[row_indices + 1]
    positions = positions[in_bounds]
    row_indices = row_indices[in_bounds]
    return row_indices, seeds[positions].view(np.int64), positions - bounds[row_indices]


def _extract_seed_positions(
    df: DataFrame, keep_cols: list[str], seed_filter: Callable | None = None
) -> DataFrame:
    """Return one row per ``seed`` occurrence that passes ``seed_filter``, with its word position in ``place``."""

    def extract_seeds(texts: pa.LargeStringArray) -> list[np.ndarray]:
        words = split_on_punctuation(texts)
        hashes = words.hashes("utf8_lower")
        seeds_by_span = [
            _compute_seeds(hashes, words.bounds, span, seed_filter)
            for span in SEED_NGRAM_SIZES
        ]
        return [np.concatenate(column) for column in zip(*seeds_by_span)]

    return flat_map_texts(df, extract_seeds, "seed bigint, place int", keep_cols)


def _build_item_seed_index(items: DataFrame) -> DataFrame:
    """Build an inverted index from seeds to items, with columns ``seed, item, item_words, needed``.

    ``needed`` is the number of seed hits a passage must have to be aligned with the item. Items are indexed by their
    rare seeds. One hit is enough if the item also has common seeds, since those may match too but are not counted.
    An item with no rare seeds is indexed by its least frequent ones. In a group of near-duplicate items, the one with
    the lowest share of rare seeds is also indexed by the common seeds, so a new variant is aligned with one
    representative instead of the whole group.
    """
    return sql(
        f"""
        WITH held AS (SELECT item, seed, max(place) AS last_place FROM $seeds GROUP BY item, seed),
        measured AS (
            SELECT seed, item, holders <= {RARE_SEED_MAX_ITEMS} AS rare,
                   max(last_place) OVER own + {min(SEED_NGRAM_SIZES)} AS item_words, count(*) OVER own AS seeds,
                   avg(int(holders <= {RARE_SEED_MAX_ITEMS})) OVER own AS rare_share,
                   row_number() OVER (PARTITION BY item ORDER BY holders, seed) AS rarity
            FROM held JOIN (SELECT seed, count(*) AS holders FROM held GROUP BY seed) USING (seed)
            WINDOW own AS (PARTITION BY item)
        )
        SELECT seed, item, item_words, if(rare AND rare_share < 1, 1, least(seeds, {SEEDS_PER_PASSAGE})) AS needed
        FROM measured
        LEFT JOIN (
            SELECT seed, min_by(item, struct(rare_share, item)) AS stand_in
            FROM measured WHERE NOT rare AND rare_share <= 0.5 GROUP BY seed
        ) USING (seed)
        WHERE rare OR item = stand_in OR rare_share = 0 AND rarity <= {SEEDS_PER_PASSAGE}
        """,
        seeds=_extract_seed_positions(items, ["item"]),
    )


def _find_candidate_pairs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return document-item pairs that share enough seeds within one passage, with all hit positions in ``places``."""
    seed_index = prepare_join_side(_build_item_seed_index(items))
    return sql(
        """
        SELECT * FROM (
            SELECT doc_id, item, item_words, min(needed) AS needed, sort_array(collect_list(place)) AS places
            FROM $hits JOIN $seeds USING (seed) GROUP BY doc_id, item, item_words
        )
        WHERE array_min(transform(places, (place, number) -> get(places, int(number + needed - 1)) - place))
            <= (needed - 1) * 2 * item_words
        """,
        hits=_extract_seed_positions(
            docs, ["doc_id"], build_hash_filter(seed_index, "seed")
        ),
        seeds=seed_index,
    )


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score if item words could match in any order."""
    sorted_item = np.sort(item)
    is_match = (
        sorted_item.take(sorted_item.searchsorted(passage), mode="clip") == passage
    )
    prefix_sums = lengths_to_bounds(np.where(is_match, MATCH_SCORE, -EDIT_PENALTY))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_alignment(
    item: np.ndarray,
    text: np.ndarray,
    positions: np.ndarray,
    min_hits: int,
    threshold: int,
) -> Alignment | None:
    """Return the best alignment around at least ``min_hits`` seeds, pruning passages that can't reach ``threshold``."""
    alignments = []
    for cluster in clusters(positions, 2 * len(item)):
        offset = max(0, int(cluster[0]) - 2 * len(item))
        passage = text[offset : cluster[-1] + 2 * len(item)]
        if len(cluster) >= min_hits and _score_upper_bound(item, passage) >= threshold:
            best = local_align(item, passage)
            alignments.append(
                best._replace(start=offset + best.start, stop=offset + best.stop)
            )
    return max(alignments, key=lambda alignment: alignment.score, default=None)


def _align_candidates(batch: pa.RecordBatch) -> Iterator[list]:
    for rows, texts in iter_text_slices(batch["text"]):
        candidates = batch["candidates"][rows]
        item_ids, item_texts, positions, min_hits, thresholds = (
            candidates.flatten().flatten()
        )
        words, item_words = split_on_punctuation(texts), split_on_punctuation(
            to_large_string_array(item_texts)
        )
        doc_hashes, item_hashes = (
            np.split(w.hashes("utf8_lower"), w.bounds[1:-1])
            for w in (words, item_words)
        )
        matches = []
        for i, doc_idx in enumerate(
            np.repeat(np.arange(len(texts)), candidates.value_lengths())
        ):
            hits = positions[i].values.to_numpy()
            threshold = thresholds[i].as_py()
            if best := _find_best_alignment(
                item_hashes[i],
                doc_hashes[doc_idx],
                hits,
                min_hits[i].as_py(),
                threshold,
            ):
                matches.append((i, len(item_hashes[i]), words.bounds[doc_idx], *best))
        if matches:
            indices, lengths, offsets, scores, matched, start_word, stop_word = (
                np.array(matches).T
            )
            row_indices, start, end = words.spans(
                offsets + start_word, offsets + stop_word
            )
            yield [
                batch["doc_id"][rows].take(row_indices),
                item_ids.take(indices),
                lengths,
                scores,
                matched,
                start,
                end,
            ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    min_words: int = 8,
    enough_words: int = 13,
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id, item_id, score, matched_words, start, end``.

    Word comparison ignores case and punctuation. ``score`` is the best alignment's score as a fraction of an exact
    copy's, and ``start`` and ``end`` are its offsets in code points. A match is reported if it reaches ``min_score``
    and scores at least as much as ``min_words`` exactly matching words (or the whole item, if shorter), or if it scores
    at least as much as ``enough_words`` exactly matching words, regardless of item length. Text shared by many items
    is not reported for each of them: a passage with no item-specific text is attributed to one of those items, and
    only if they consist mostly of shared text.

    ``benchmark`` has columns ``item_id, text``. Items are deduplicated by text, keeping the smallest id, which may be
    null. On either side, null texts and texts with fewer than three words never match. Null and duplicate document ids
    are handled by ``deduplicate_by_id``. If either input is empty, the result is empty.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    threshold = f"ceil({MATCH_SCORE} * least(item_words, {enough_words}, greatest({min_words}, {min_score} * item_words)))"
    candidates = sql(
        f"""
        SELECT doc_id, collect_list(struct(item_id, text, places, needed, {threshold} AS bar)) AS candidates
        FROM (
            SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY item) DIV {_ITEMS_PER_ROW} AS part
            FROM $seeded JOIN $items USING (item)
        )
        GROUP BY doc_id, part
        """,
        seeded=_find_candidate_pairs(docs, items),
        items=materialize(items),
    )
    candidates = materialize(candidates)
    build_batch = make_record_batch_builder(_ALIGNMENTS_SCHEMA)
    passages = (
        prefilter_by_ids(docs, candidates)
        .withColumn("text", F.make_valid_utf8("text"))
        .join(candidates, "doc_id")
    )
    alignments = passages.mapInArrow(
        lambda batches: (
            build_batch(cols) for batch in batches for cols in _align_candidates(batch)
        ),
        _ALIGNMENTS_SCHEMA,
    )
    return alignments.filter(f"points >= {threshold}").selectExpr(
        "doc_id",
        "item_id",
        f"points / ({MATCH_SCORE} * item_words) AS score",
        "matched_words",
        "start",
        "end",
    )
