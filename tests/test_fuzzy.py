import itertools
import random

import pytest

from reelsift import session
from reelsift.functions.edit_distance import osa_distance
from reelsift.functions.text import join_words, lower_case, split_title_words, tokenize
from reelsift.operators import fuzzy
from reelsift.session import create_small_df
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    count_shuffled_rows,
    collect_tuples,
)


def reference_osa_distance(a, b):
    """Compute the optimal string alignment distance using the full dynamic programming table."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            min_cost = min(rows[-1][j] + 1, row[-1] + 1, rows[-1][j - 1] + (x != y))
            is_transposition = i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]
            row.append(
                min(min_cost, rows[-2][j - 2] + 1) if is_transposition else min_cost
            )
        rows.append(row)
    return rows[-1][-1]


def add_typos(word, num_edits, alphabet, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(word))
        letter = rng.choice(alphabet)
        prefix = word[:pos]
        char = word[pos]
        next_char = word[pos + 1 : pos + 2]
        suffix = word[pos + 2 :]
        word = (
            prefix
            + rng.choice(
                [
                    next_char,
                    letter + next_char,
                    letter + char + next_char,
                    next_char + char,
                ]
            )
            + suffix
        )
    return word


def generate_all_words(alphabet, lengths):
    return [
        "".join(word)
        for length in lengths
        for word in itertools.product(alphabet, repeat=length)
    ]


def short_words():
    queries = random.Random(1).sample(
        generate_all_words("abc", range(8)), 25
    ) + generate_all_words("ab", range(4))
    return queries, generate_all_words("abc", range(1, 9))


def long_words():
    rng, alphabet = random.Random(2), "abcdé𝒜"
    base_words = [
        "".join(rng.choices(alphabet, k=length))
        for length in [5, 6, 7, 12, *range(18, 25), 40]
    ]
    return base_words, {
        add_typos(word, rng.randint(1, 3), alphabet, rng)
        for word in base_words
        for _ in range(300)
    }


def make_words_df(spark, column_name, words):
    return create_small_df(spark, f"{column_name} string", [(word,) for word in words])


@pytest.mark.parametrize("words", [short_words, long_words])
def test_fuzzy_join_matches_brute_force(spark, words):
    queries, terms = words()
    max_edits = {query: (len(query) >= 3) + (len(query) >= 6) for query in queries}
    candidates = (
        (a, b, reference_osa_distance(a, b))
        for a in max_edits
        for b in terms
        if abs(len(a) - len(b)) <= max_edits[a]
    )
    matches_df = fuzzy.find_fuzzy_matches(
        make_words_df(spark, "query_term", [*queries, None]),
        make_words_df(spark, "term", terms),
    )
    assert_same_rows(
        collect_tuples(matches_df.drop("similarity")),
        [row for row in candidates if row[2] <= max_edits[row[0]]],
    )


@pytest.mark.parametrize("broadcast_rows", [0, session.BROADCAST_ROWS])
def test_long_words_with_shared_prefix_avoid_all_pairs_comparison(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    prefix = "thesameoldbeginning"
    candidate_counts = []
    term_suffixes = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(600)]
    query_suffixes = [f"x{suffix[1:]}y" for suffix in term_suffixes]
    for size in (300, 600):
        queries_df = make_words_df(
            spark, "query_term", [prefix + suffix for suffix in query_suffixes[:size]]
        )
        terms_df = make_words_df(
            spark, "term", [prefix + suffix for suffix in term_suffixes[:size]]
        )
        candidate_counts.append(
            fuzzy._find_candidate_pairs(queries_df, terms_df).count()
        )
    assert candidate_counts[1] < 2.5 * candidate_counts[0]
    candidates = (
        (a, b, reference_osa_distance(a, b))
        for a in set(query_suffixes)
        for b in term_suffixes
        if len(set(a) - set(b)) <= 2
    )
    expected = [
        (prefix + a, prefix + b, distance)
        for a, b, distance in candidates
        if distance <= 2
    ]
    assert_same_rows(
        collect_tuples(
            fuzzy.find_fuzzy_matches(queries_df, terms_df).drop("similarity")
        ),
        expected,
    )


def test_very_long_texts_are_not_broadcast_despite_low_row_count(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "BROADCAST_TEXT_BYTES", 100_000)
    matches_df = fuzzy.find_fuzzy_matches(
        make_words_df(spark, "query_term", ["ab" * 5000]),
        make_words_df(spark, "term", ["ab" * 4999]),
    )
    assert (
        "BroadcastExchange" not in get_executed_plan(matches_df)
        and matches_df.count() == 1
    )


def test_osa_distance_matches_reference(spark):
    pairs = [
        *itertools.product(generate_all_words("abé", range(5)), repeat=2),
        ("xxxxca", "xxxxabc"),
        ("abxcd", "baxdc"),
    ]
    distances_df = (
        create_small_df(spark, "a string, b string", pairs)
        .repartition(8)
        .selectExpr("*", osa_distance("a", "b"))
    )
    assert_same_rows(
        collect_tuples(distances_df),
        [(a, b, min(reference_osa_distance(a, b), 3)) for a, b in pairs],
    )


def test_term_expansion_keeps_only_the_fifty_most_similar_terms(spark):
    similar_terms = [f"stor{a}{b}" for a in "abcdfghij" for b in "abcdfghij"]
    expansions_df = fuzzy.expand_terms(
        make_words_df(spark, "query_term", ["stores"]),
        make_words_df(spark, "term", [*similar_terms, "ztores"]),
    )
    assert [row.term for row in expansions_df.orderBy("rank").collect()] == [
        "ztores",
        *similar_terms[:49],
    ]


def test_titles_split_into_search_tokens(spark):
    cases = {
        "Bug's Life, A": ["bug's", "life", "a"],
        "E.T. the Extra-Terrestrial": ["e.t", "the", "extra", "terrestrial"],
        "20,000 Leagues 3:10 Se7en": ["20,000", "leagues", "3", "10", "se7en"],
        "AMÉLIE Amélie ΟΔΟΣ İl": ["amélie", "ame", "lie", "οδος", "i", "l"],
        "a_" * 20_000: ["a_" * 20_000],
        "?!": [],
        None: [],
    }
    assert (
        dict(
            collect_tuples(
                make_words_df(spark, "title", cases).selectExpr(
                    "title", tokenize("title")
                )
            )
        )
        == cases
    )


def test_lower_case_follows_unicode_for_the_final_sigma(spark):
    titles = ["ΟΔΟΣ-ΑΘΗΝΑ", "ΟΔΟΣ:ΑΘΗΝΑ", "ΟΔΟΣ_Α", "ΟΔΟΣ2Α", "Α-Σ", "İIÌ"]
    assert collect_tuples(
        make_words_df(spark, "title", titles).selectExpr(lower_case("title"))
    ) == [(t.lower(),) for t in titles]


def test_title_split_and_join_round_trip(spark):
    titles = ["", " ", " Two  spaces ", "No break\there"]
    words_df = make_words_df(spark, "title", titles).selectExpr(
        f"{split_title_words('title')} AS words"
    )
    assert collect_tuples(words_df.selectExpr("words", join_words("words"))) == [
        (title.split(" "), title) for title in titles
    ]


@pytest.mark.parametrize("most_keys", [fuzzy.MOST_KEYS_PER_STEM, 1000])
def test_shuffle_join_matches_broadcast_join_with_and_without_skewed_stems(
    spark, monkeypatch, most_keys
):
    queries = short_words()[0]
    terms = generate_all_words("ab", range(1, 9)) + generate_all_words(
        "bc", range(1, 6)
    )
    queries = make_words_df(spark, "query_term", queries)
    terms = make_words_df(spark, "term", set(terms))
    expected = collect_tuples(fuzzy.find_fuzzy_matches(queries, terms))
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(fuzzy, "MOST_KEYS_PER_STEM", most_keys)
    assert_same_rows(collect_tuples(fuzzy.find_fuzzy_matches(queries, terms)), expected)


def test_large_join_shuffles_each_word_per_stem_not_per_key(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(200)]
    pairs_df = fuzzy._find_candidate_pairs(
        make_words_df(spark, "query_term", words), make_words_df(spark, "term", words)
    )
    assert count_shuffled_rows(pairs_df, "term") <= 11 * len(words)
