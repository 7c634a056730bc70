"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. ``shingles`` reduces each set to its shared shingles and filters out sets that have too few.
2. Sets that are equal after this step, including exact duplicates, form one equivalence *class*.
3. Similar classes are grouped into *families* of bounded size. The inverted index stores families, not documents.
4. Probing the index yields candidate family pairs. Long posting lists are split into tiles.
5. Each family pair yields a link count and one spanning edge per member, without enumerating document pairs.

Steps 3 to 5 use the pruning rules in ``set_relations``. Family assignment affects performance only, not results.

A text with millions of near duplicates produces thousands of families, too many to compare pairwise. A first pass
compares each with just one other family. This assigns most classes to a single component, recorded in the
``settled`` column, and families within that component need no further comparison with each other.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.llm.batches import (
    make_record_batch_builder,
    iter_bounded_slices,
    get_utf8_buffer,
)
from reelsift.llm.components import connected_components
from reelsift.llm.corpus import (
    prepare_join_side,
    materialize_and_release,
    deduplicate_by_id,
)
from reelsift.llm.set_relations import (
    PostingEntries,
    SetFamily,
    build_set_families,
    probe_inverted_index,
    summarize_links,
)
from reelsift.llm.shingles import find_shared_shingles
from reelsift.operators.arrays import to_values
from reelsift.session import materialize, sql

# Approximate maximum number of sets and shingles in each group from which families are built.
GROUP_SETS = 512
SHINGLES_PER_GROUP = 1 << 18
# Similar classes that span more groups than this are assigned to components in a first pass.
CROWDED_GROUPS = 8
# Approximate maximum number of indexed entries, and of probes, in each posting list tile.
TILE_SIZE = 512

_FAMILIES_SCHEMA = (
    f"settled bigint, family bigint, weight bigint, {', '.join(f'{name} binary' for name in SetFamily._fields)},"
    " shingles array<bigint>, least_sizes array<bigint>, reach array<bigint>"
)
_PAIRS_SCHEMA = "lighter bigint, heavier bigint"
_LINKS_SCHEMA = "set_id bigint, root bigint, links bigint"


def _build_equivalence_classes(sets: DataFrame) -> DataFrame:
    """Aggregate sets by ``twin_key``. ``own`` counts the leading shared shingles that occur only within the class."""
    return sql(
        """
        SELECT twin_key, min(doc_id) AS set_id, count(*) AS copies, min(size) AS size, min(anchor) AS anchor,
               min(length(shared)) DIV 8 AS common, if(min(lowest_count) = count(*), min(rarest), 0) AS own
        FROM $sets WHERE twin_key IS NOT NULL GROUP BY twin_key
        """,
        sets=sets,
    )


def _find_oversized_keys(classes: DataFrame, key: str, max_groups: int) -> DataFrame:
    """Return the ``key`` values whose classes need more than ``max_groups`` groups, with that count as ``parts``."""
    num_parts = F.expr(
        f"ceil(greatest(count(*) / {GROUP_SETS}, sum(size) / {SHINGLES_PER_GROUP})) AS parts"
    )
    return classes.groupBy(key).agg(num_parts).filter(f"parts > {max_groups}")


def _build_families(
    sets: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialize one row per family with its index entries. All members share one ``settled`` component, or null."""
    keyed_classes = classes.withColumn("kin", F.xxhash64("anchor", "settled"))
    groups = sql(
        """
        SELECT settled, collect_list(struct(set_id, size, copies, substring(shared, int(8 * own + 1)))) AS members
        FROM $classes LEFT JOIN $split USING (kin) JOIN $sets ON set_id = doc_id AND shared IS NOT NULL
        GROUP BY settled, kin, pmod(xxhash64(set_id), coalesce(parts, 1))
        """,
        classes=keyed_classes,
        split=prepare_join_side(_find_oversized_keys(keyed_classes, "kin", 1)),
        sets=sets.select("doc_id", "shared"),
    )
    build_batch = make_record_batch_builder(_FAMILIES_SCHEMA)

    def iter_family_rows(
        settled_component: pa.Scalar, members: pa.ListScalar
    ) -> Iterator[tuple]:
        *numeric_columns, shared_shingles = members.values.flatten()
        data, bounds = get_utf8_buffer(shared_shingles.cast(pa.large_binary()))
        for family, entries in build_set_families(
            *map(to_values, numeric_columns),
            data.view(np.int64),
            bounds // 8,
            threshold,
        ):
            serialized = (values.tobytes() for values in family)
            yield settled_component.as_py(), family.ids.min(), sum(
                map(len, family)
            ), *serialized, *entries

    def build_family_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                to_values(batch["members"].value_lengths()), GROUP_SETS
            ):
                rows = [
                    row
                    for group in zip(*batch[row_slice].columns)
                    for row in iter_family_rows(*group)
                ]
                yield build_batch(map(list, zip(*rows)))

    return materialize(groups.mapInArrow(build_family_batches, _FAMILIES_SCHEMA))


def _build_index_tiles(families: DataFrame) -> DataFrame:
    """Split the posting lists into tiles of ``indexed`` entries and the ``probes`` to match against them.

    Every entry is a probe, so only one side of each pair needs to be indexed. This is usually the smaller set, for
    which ``reach >= size``. If a list contains exactly one ``settled`` component, the families outside that component
    are indexed instead.
    """
    entries = families.selectExpr(
        "settled",
        "family",
        "weight",
        "inline(arrays_zip(shingles, least_sizes, reach)) AS (shingle, size, reach)",
    )
    posting_list_stats = sql(
        f"""
        SELECT shingle, one_settled, ceil(if(one_settled, unsettled, smaller) / {TILE_SIZE}) AS tile_rows, tile_columns
        FROM (
            SELECT shingle, min(settled) = max(settled) AS one_settled, count_if(settled IS NULL) AS unsettled,
                   count_if(reach >= size) AS smaller, ceil(count(*) / {TILE_SIZE}) AS tile_columns
            FROM $entries GROUP BY shingle HAVING count(*) > 1
        )
        """,
        entries=entries,
    )
    return sql(
        """
        SELECT collect_list(entry) FILTER (WHERE NOT probe) AS indexed,
               collect_list(entry) FILTER (WHERE probe) AS probes
        FROM (
            SELECT *, struct(size, reach, weight, family, coalesce(settled, family) AS circle) AS entry,
                   if(one_settled, settled IS NULL, reach >= size) AS in_index, xxhash64(family) AS draw
            FROM $entries JOIN $lists USING (shingle)
        )
        LATERAL VIEW explode(if(in_index, array(true, false), array(true))) AS probe
        LATERAL VIEW explode(sequence(0, if(probe, tile_rows, tile_columns) - 1)) AS copy
        GROUP BY shingle, if(probe, copy, pmod(draw, tile_rows)), if(probe, pmod(draw, tile_columns), copy)
        """,
        entries=entries,
        lists=prepare_join_side(posting_list_stats.filter("tile_rows > 0")),
    )


def _unpack_tile_entries(lists: pa.ListArray) -> tuple[PostingEntries, np.ndarray]:
    """Return the posting entries keyed by tile, and their stacked ``weight``, ``family`` and ``circle`` fields."""
    size, reach, *family_fields = map(to_values, lists.flatten().flatten())
    return PostingEntries(
        np.repeat(np.arange(len(lists)), lists.value_lengths()), size, reach
    ), np.stack(family_fields)


def _candidates(families: DataFrame) -> DataFrame:
    """Return the family pairs that may contain a link, excluding those in the same ``settled`` component."""
    build_batch = make_record_batch_builder(_PAIRS_SCHEMA)

    def probe_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index_counts, probe_counts = (
                to_values(column.value_lengths()).astype(np.int64)
                for column in batch.columns
            )
            for row_slice in iter_bounded_slices(
                index_counts * probe_counts, TILE_SIZE**2
            ):
                (index, index_fields), (probes, probe_fields) = map(
                    _unpack_tile_entries, batch[row_slice].columns
                )
                index_hits, probe_hits = probe_inverted_index(index, probes)
                (a_weight, a, a_component), (b_weight, b, b_component) = (
                    index_fields[:, index_hits],
                    probe_fields[:, probe_hits],
                )
                a_first = (a_weight < b_weight) | (a_weight == b_weight) & (a < b)
                pairs = pa.table(
                    build_batch(
                        np.where(a_first, [a, b], [b, a])[:, a_component != b_component]
                    )
                )
                yield from pairs.group_by(
                    pairs.column_names, use_threads=False
                ).aggregate([]).to_batches()

    return (
        _build_index_tiles(families).mapInArrow(probe_tiles, _PAIRS_SCHEMA).distinct()
    )


def _pair_with_largest_neighbour(families: DataFrame) -> DataFrame:
    """Pair each family with the largest family in any of its posting lists, dropping self-pairs."""
    return sql(
        """
        WITH entries AS (SELECT struct(length(ids), family) AS own, explode(shingles) AS shingle FROM $families)
        SELECT own.family AS lighter, max(largest).family AS heavier
        FROM entries JOIN (SELECT shingle, max(own) AS largest FROM entries GROUP BY shingle) USING (shingle)
        GROUP BY 1 HAVING lighter != heavier
        """,
        families=families,
    )


def _links(families: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the given family pairs, and compare each family without a ``settled`` component with itself.

    Each linked class yields one or more rows with its ``set_id``, a ``links`` count, and a ``root`` that is reachable
    through those links.
    """
    self_pairs = families.filter("settled IS NULL AND length(ids) > 8").selectExpr(
        "family AS lighter", "family AS heavier"
    )
    # Join the smaller family first, since only the first side is shuffled once per pair.
    joined_pairs = sql(
        """
        SELECT /*+ MERGE(l, h) */ l.members AS lighter, h.members AS heavier
        FROM $pairs JOIN $families l ON lighter = l.family JOIN $families h ON heavier = h.family
        """,
        pairs=materialize(pairs).unionByName(self_pairs),
        families=families.select(
            "family", F.struct(*SetFamily._fields).alias("members")
        ),
    )
    build_batch = make_record_batch_builder(_LINKS_SCHEMA)

    def deserialize(members: pa.StructScalar) -> SetFamily:
        return SetFamily(
            *(np.frombuffer(values, np.int64) for values in members.as_py().values())
        )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                summarize_links(deserialize(left), deserialize(right), threshold)
                for left, right in zip(*batch.columns)
            ]
            by_root = pa.table(build_batch(np.hstack(summaries))).group_by(
                ["set_id", "root"], use_threads=False
            )
            yield from by_root.aggregate([("links", "sum")]).rename_columns(
                {"links_sum": "links"}
            ).to_batches()

    return materialize(joined_pairs.mapInArrow(compare_pairs, _LINKS_SCHEMA))


def _find_set_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")


def _similarity_join(
    sets: DataFrame, classes: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Find links between classes: each exactly once if ``count_links``, otherwise enough to preserve the components."""
    linkable = classes.filter(
        f"(common - own) * {threshold.denominator} >= size * {threshold.numerator}"
    )
    unassigned = linkable.withColumn("settled", F.lit(None).cast("bigint"))
    skewed_anchors = _find_oversized_keys(linkable, "anchor", CROWDED_GROUPS)
    if count_links or skewed_anchors.isEmpty():
        families = _build_families(sets, unassigned, threshold)
        return _links(families, _candidates(families), threshold)

    families = _build_families(
        sets,
        unassigned.join(prepare_join_side(skewed_anchors), "anchor", "left_semi"),
        threshold,
    )
    first_pass_links = _links(
        families, _pair_with_largest_neighbour(families), threshold
    )
    assigned = materialize(
        linkable.join(_find_set_components(first_pass_links), "set_id", "left")
    )
    large_components = prepare_join_side(
        _find_oversized_keys(assigned, "component", 1).selectExpr(
            "component", "component AS settled"
        )
    )
    families = _build_families(
        sets, assigned.join(large_components, "component", "left"), threshold
    )
    return first_pass_links.unionByName(
        _links(families, _candidates(families), threshold)
    )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, count_links: bool = False
) -> DataFrame:
    """Cluster near duplicates and return one row per document: ``doc_id, n_shingles, component_id``.

    Each document is represented by its set of distinct ``width``-word shingles, after splitting on ASCII whitespace
    and lowercasing A-Z. A document with fewer words has a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``threshold``, and ``component_id`` is the smallest id in the document's
    connected component. The result is exact, barring collisions between 64-bit shingle hashes.

    ``count_links`` adds ``n_links``, the exact number of documents each document is linked to. Comparisons within a
    known component can then no longer be skipped, so the cost of a cluster is quadratic in its number of families.

    A null or blank text has an empty set and no links. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = materialize_and_release(
        find_shared_shingles(
            deduplicate_by_id(docs.select("doc_id", "text")), width, exact_threshold
        )
    )
    classes = materialize(_build_equivalence_classes(sets))
    links = _similarity_join(sets, classes, exact_threshold, count_links)
    is_linked_within_class = f"common * {exact_threshold.denominator} >= (2 * size - common) * {exact_threshold.numerator}"
    linked_classes = sql(
        f"""
        SELECT twin_key, coalesce(component, set_id) AS component,
               coalesce(links, 0) + if({is_linked_within_class}, copies - 1, 0) AS n_links
        FROM $classes
        LEFT JOIN (SELECT set_id, sum(links) AS links FROM $links GROUP BY set_id) USING (set_id)
        LEFT JOIN $components USING (set_id)
        """,
        classes=classes,
        links=links,
        components=_find_set_components(links),
    )
    result = sets.join(
        prepare_join_side(linked_classes.filter("n_links > 0")), "twin_key", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")
