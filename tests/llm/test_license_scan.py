import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelsift.llm import queries
from reelsift.llm.alignment import local_align
from reelsift.llm.batches import to_large_string_array
from reelsift.llm.license_scan import LicenseIndex, find_licenses, winnow
from reelsift.llm.license_templates import TEMPLATES, LicenseTemplate
from reelsift.llm.words import split_on_punctuation
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
)

MIT = TEMPLATES[0].text


def scan(*texts):
    return LicenseIndex(TEMPLATES).scan(to_large_string_array(texts), 0.7)


@given(st.lists(st.integers(0, 9), min_size=4))
def test_winnowing_selects_rightmost_minimum_per_window(hashes):
    expected = {
        min(range(start, start + 4), key=lambda i: (hashes[i], -i))
        for start in range(len(hashes) - 3)
    }
    assert winnow(np.array(hashes), 4).tolist() == sorted(expected)


def test_each_template_matches_only_its_own_license():
    results = scan(
        *(
            f"{generate_text(30, 1)}\n{template.text}\n{generate_text(30, 2)}"
            for template in TEMPLATES
        )
    )
    for template, matches in zip(TEMPLATES, results, strict=True):
        assert [match[:2] for match in matches] == [(template.license, 1)]


def test_coverage_and_span_of_edited_license():
    edited = (
        MIT.replace("free of charge, ", "")
        .replace("person ", "people or firm ")
        .upper()
        .replace("\n", "\n * ")
    )
    text = f"é😀 {generate_text(40, 1)} {edited} {generate_text(40, 2)}"
    (((name, coverage, start, end),),) = scan(text)
    assert (
        name == "MIT" and coverage == 83 / 87 and text[start:end] == edited.rstrip(".")
    )


def mit_license_with_insertions(insertion, positions=(43,)):
    """Return the MIT license text with a synthetic ``insertion`` before each word index in ``positions``."""
    return " ".join(
        f"{insertion} {word}" if i in positions else word
        for i, word in enumerate(MIT.split())
    )


@pytest.mark.parametrize("places", [(43,), (15,), (70,), (20, 40, 60)])
@pytest.mark.parametrize("length", [20, 100, 5000])
def test_license_with_insertions_yields_single_match(length, places):
    license_text = mit_license_with_insertions(generate_text(length, 3), places)
    text = f"{generate_text(40, 1)} {license_text} {generate_text(40, 2)}"
    (((name, coverage, start, end),),) = scan(text)
    assert (name, coverage, text[start:end]) == ("MIT", 1, license_text.rstrip("."))


def test_license_with_long_deletion_yields_single_match():
    text = " ".join(MIT.split()[:33] + MIT.split()[53:])
    assert scan(text) == [[("MIT", 66 / 87, 0, len(text) - 1)]]


def test_repeated_licenses_and_nested_notices_match_separately():
    license_text = mit_license_with_insertions(
        f"{generate_text(50, 1)} a copy of this software. All rights reserved. {generate_text(50, 2)}"
    )
    (matches,) = scan(" ".join([license_text] * 30))
    assert [match[:2] for match in matches] == [
        ("MIT", 1),
        ("LicenseRef-All-Rights-Reserved", 1),
    ] * 30


def test_repeated_reordered_or_short_fragments_are_not_merged():
    first = " ".join(MIT.split()[:43])
    second = " ".join(MIT.split()[43:])
    pairs = [(first, first), (second, first), ("Released under the", "the MIT License")]
    assert (
        scan(*(f"{before} {generate_text(20, 1)} {after}" for before, after in pairs))
        == [[]] * 3
    )


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_short_license_span_and_coverage_include_last_paragraph(name, ending):
    words = max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    ).split()
    text = f"{' '.join(words)} {generate_text(40, 1)}"
    ((matched_name, coverage, start, end),), (truncated_match,) = scan(
        text, " ".join(words[:-10])
    )
    assert (matched_name, coverage, start) == (name, 1, 0) and text[:end].endswith(
        ending
    )
    assert truncated_match[0] == name and 0.9 < truncated_match[1] < 1


def test_warranty_disclaimer_alone_does_not_match():
    disclaimers = [
        re.search(r"TH(E|IS)\sSOFTWARE\sIS\sPROVIDED.*", template.text, re.DOTALL)
        for template in TEMPLATES
    ]
    assert (
        scan(*(disclaimer[0] for disclaimer in disclaimers if disclaimer)) == [[]] * 5
    )


def test_fragments_and_other_licenses_do_not_match():
    assert (
        scan(
            MIT[:200],
            "Released under the Zlib License",
            "Licensed under CC BY 3.0",
            "rights reserved",
        )
        == [[]] * 4
    )


def test_handles_edge_case_rows_and_repeated_notices(spark):
    repeated_notices = (
        "All rights reserved. All rights reserved. Released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, repeated_notices),
        (4, f"{generate_text(50_000, 1)} {MIT}"),
        (1, None),
    ]
    results = find_licenses(make_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, [match.license[:10] for match in matches])
        for doc_id, matches in results
    ]
    assert actual == [
        (1, []),
        (2, []),
        (None, ["LicenseRef", "LicenseRef", "MIT"]),
        (4, ["MIT"]),
        (1, []),
    ]
    assert find_licenses(make_documents_df(spark, [])).collect() == []


def test_merging_across_gap_does_not_match_wrong_license_version():
    notice = """This library is free software; you may redistribute it and/or modify it under the same terms as Perl
    itself. These terms are your choice of any of (1) the Perl Artistic Licence, or (2) version 2 of the GNU General
    Public License as published by the Free Software Foundation, or (3) any later version of the GNU General Public
    License."""
    assert [match[0] for match in scan(notice)[0]] == ["GPL-2.0"]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("GNU Lesser General Public License, version 2", ["LGPL-2.0"]),
        ("GNU Library General Public License, version 2", ["LGPL-2.0"]),
        ("GNU Lesser General Public License (LGPL), version 2.1", ["LGPL-2.1"]),
        ("GNU General Public License (GPL), version 2", ["GPL-2.0"]),
        ("GNU Affero General Public License, version 2", []),
    ],
)
def test_distinguishes_license_names_differing_by_one_word(name, wanted):
    assert [match[0] for match in scan(f"Licensed under the {name}.")[0]] == wanted


def test_fingerprinting_has_high_recall_against_brute_force_alignment():
    rng = random.Random(0)
    index = LicenseIndex(TEMPLATES)

    def apply_random_edits(template):
        edit_options = (
            [[word], [], ["other"], [word, "other"]] for word in template.text.split()
        )
        return " ".join(
            token
            for options in edit_options
            for token in rng.choices(options, [17, 1, 1, 1])[0]
        )

    def scan_brute_force(text):
        words = split_on_punctuation(to_large_string_array([text])).hashes("utf8_lower")
        licenses = set()
        for template_id, template in enumerate(index.words):
            if index.names_it(template_id, words):
                _, matched, start, stop = local_align(template, words)
                if matched >= 0.7 * len(template) and index.names_it(
                    template_id, words[start:stop]
                ):
                    licenses.add(index.names[template_id])
        return licenses

    texts = [
        f"{generate_text(20, 1)} {apply_random_edits(template)} {generate_text(20, 2)}"
        for template in TEMPLATES + TEMPLATES[:20] * 4
    ]
    expected = list(map(scan_brute_force, texts))
    actual = [{match[0] for match in matches} for matches in scan(*texts)]
    assert all(
        names <= expected_names for names, expected_names in zip(actual, expected)
    )
    assert sum(map(bool, actual)) >= 0.97 * sum(map(bool, expected)) > 120


def test_supports_custom_templates(spark):
    docs_df = make_documents_df(spark, [(1, "Use it as you like, friend")])
    result_df = find_licenses(docs_df, [LicenseTemplate("Own", "use it as you like")])
    assert collect_tuples(result_df.selectExpr("inline(licenses)")) == [
        ("Own", 1.0, 0, 18)
    ]
    assert collect_tuples(find_licenses(docs_df, [])) == [(1, [])]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(docs_df, [LicenseTemplate("Own", "too short")])


def test_report_includes_every_notice_in_corpus(spark):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = []
    for doc_id, text in query_duckdb(
        get_data_dir("sf0.01"), "SELECT doc_id, text FROM documents"
    ):
        starts = {line: text.find(line) for line in notices if line in text}
        matches = [
            (doc_id, notices[line], 1.0, start, start + len(line))
            for line, start in starts.items()
        ]
        expected += matches or [(doc_id, None, None, None, None)]
    assert_same_rows(
        collect_tuples(queries.license_report(spark, get_data_dir("sf0.01"))), expected
    )
