"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import itertools
import random
import re
import string
import sysconfig
from pathlib import Path

import numpy as np
import pytest

from reelsift.llm import crf, queries, secret_features, secret_scan
from reelsift.llm.batches import to_large_string_array, lengths_to_bounds
from reelsift.llm.secret_examples import plant
from reelsift.session import create_small_df
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    query_duckdb,
    generate_text,
    get_data_dir,
)

HEX = "0123456789abcdef" * 2
SECRET_TEMPLATES = [
    "export AWS_SECRET_ACCESS_KEY={}",
    "mysql -u root --password {} shop",
    "<password>{}</password>",
    "curl -H 'X-Api-Key: {}' https://example.com",
    "Server=db;User Id=sa;Pwd={};Encrypt=true",
    "'secret' => '{}',",
    'token := "{}"',
    "machine example.com login jo password {}",
    "redis://:{}@cache:6379/0",
    "https://example.com/v1?access_key={}&page=2",
    'client.setApiKey("{}");',
    "define('DB_PASSWORD', '{}');",
    'os.environ["SERVICE_TOKEN"] = "{}"',
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_text(60, doc_id)) for doc_id in range(200)] + [
        (None, "no id"),
        (1, None),
        (1, None),
    ]
    return secret_scan.fit_secret_tagger(
        secret_scan.planted_examples(make_documents_df(spark, rows))
    )


def make_random_crf(seed, lengths):
    rng = np.random.default_rng(seed)
    model = crf.ChainModel(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    return model, rng.integers(9, size=(2, sum(lengths)))


def brute_force_path_scores(model, features):
    """Return the score of every possible tag sequence for a single text."""
    emissions = model.emissions(features)
    return {
        tags: emissions[range(len(tags)), tags].sum()
        + model.transitions[(0, *tags), (*tags, 0)].sum()
        for tags in itertools.product(crf.TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(8))
def test_blockwise_decoding_finds_highest_scoring_path(seed):
    lengths = [3, 0, 1, 6, 5, seed]
    model, features = make_random_crf(seed, lengths)
    scores_per_text = [
        brute_force_path_scores(model, part)
        for part in np.split(features, lengths_to_bounds(lengths)[1:-1], axis=1)
    ]
    best_tags = [
        tag for scores in scores_per_text for tag in max(scores, key=scores.get)
    ]
    assert model.decode(features, lengths_to_bounds(lengths)).tolist() == best_tags


def test_forward_backward_gradients_match_finite_differences():
    model, features = make_random_crf(1, [4, 2])

    def compute_loss():
        examples = [
            (brute_force_path_scores(model, features[:, :4]), (0, 1, 2, 0)),
            (brute_force_path_scores(model, features[:, 4:]), (1, 2)),
        ]
        return np.mean(
            [
                np.logaddexp.reduce(list(scores.values())) - scores[tags]
                for scores, tags in examples
            ]
        )

    for weights, gradient in zip(
        model, model.gradients(features, np.array([4, 2]), np.array([0, 1, 2, 0, 1, 2]))
    ):
        direction = np.random.default_rng(2).normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(model):
    texts, spans = zip(
        *(plant(generate_text(200, seed), seed) for seed in range(10**6, 10**6 + 1000))
    )
    expected = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    detected = set(secret_scan.find_tagged_spans(to_large_string_array(texts), model))
    assert len(detected & expected) > 0.9 * max(len(detected), len(expected))


@pytest.mark.parametrize("setting", SECRET_TEMPLATES)
def test_extracts_exact_secret_spans_from_commands_and_config(model, setting):
    alphabet = string.ascii_letters + string.digits
    values = [
        "".join(random.Random(row).choices(alphabet, k=16 + row)) for row in range(30)
    ]
    texts = [
        f"{generate_text(15, row)}\n{setting.format(value)}\n{generate_text(15, value)}"
        for row, value in enumerate(values)
    ]
    detected = {
        texts[row][start:end]
        for row, start, end in secret_scan.find_tagged_spans(
            to_large_string_array(texts), model
        )
    }
    assert len(detected & set(values)) >= 27


def test_false_positive_rate_is_low_on_stdlib_source(model):
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    files = [
        file
        for package in ("asyncio", "email", "http", "logging")
        for file in stdlib_dir.glob(f"{package}/*.py")
    ]
    sources = [file.read_text(encoding="utf-8") for file in files]
    false_positives = list(
        secret_scan.find_tagged_spans(to_large_string_array(sources), model)
    )
    assert len(false_positives) < sum(source.count("\n") for source in sources) / 1000


def test_scan_combines_tagger_and_pattern_spans_on_edge_case_rows(spark, model):
    key = "ghp_" + "aB3xK9mQ2pL7" * 3
    long_text = generate_text(40_000, 1)
    cases = {
        f'é😀 Token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "API_KEY':  'abcdefgh' but token=short": [("assign", "abcdefgh")],
        f"AKIA{'Z' * 12} and {HEX[1:].replace('a', ' ')}": [
            ("access", "AKIA" + "Z" * 12)
        ],
        f"{long_text} {key} end": [("tagged", key)],
        "connect to mysql://root:Zq8vTn2xWb5k@db.example.com today": [
            ("tagged", "Zq8vTn2xWb5k")
        ],
        "write to jo.17@mail3.example.com from 10.22.3.114 or call +1 (136) 555-7479": [],
        "": [],
        None: [],
    }
    docs_df = make_documents_df(spark, [(None, text) for text in [*cases, ""]])
    rows = secret_scan.find_secrets(docs_df, model, keep=["text"]).collect()
    assert len(rows) == len(cases) + 1
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in rows
    } == cases


def test_tagger_trains_on_full_length_labelled_files(spark):
    def generate_labelled_file(seed):
        text, spans = "", []
        while len(text) < 10_000:
            value = "".join(
                random.Random(seed + len(text)).choices(
                    string.ascii_letters + string.digits, k=24
                )
            )
            text += f"{generate_text(40, seed + len(text))} vault_key = {value} "
            spans.append((len(text) - 25, len(text) - 1))
        return text, spans

    schema = "text string, spans array<struct<start: bigint, end: bigint>>"
    examples_df = create_small_df(
        spark, schema, [generate_labelled_file(0), ("", None), (None, None)]
    )
    windows = (
        secret_scan._split_into_windows(examples_df)
        .filter("spans IS NOT NULL")
        .collect()
    )
    intact_secrets = {
        text[start:end]
        for text, spans in windows
        for start, end in spans
        if 0 <= start < end <= len(text)
    }
    assert intact_secrets == {
        generate_labelled_file(0)[0][start:end]
        for start, end in generate_labelled_file(0)[1]
    }
    text, spans = generate_labelled_file(10**6)
    detected = {
        span[1:]
        for span in secret_scan.find_tagged_spans(
            to_large_string_array([text]), secret_scan.fit_secret_tagger(examples_df)
        )
    }
    assert detected == set(spans)


def reference_features(text):
    """Yield each token's feature template values, computed one token at a time as a reference."""
    matches = list(
        re.finditer(rb"[A-Za-z0-9_+/\-\x80-\xff]+|([^\s\0])\1*", text.encode())
    )
    shapes, token_classes, roles = [], [], []
    for token in (match[0] for match in matches):
        char_patterns = [
            b"[a-z]",
            b"[A-Z]",
            b"[0-9]",
            b"[_+/-]",
            b"[^0-9a-fA-F-]",
            b"[^A-Za-z0-9_+/-]",
        ]
        has_lower, has_upper, has_digit, _, _, has_other = flags = [
            bool(re.search(pattern, token)) for pattern in char_patterns
        ]
        num_runs = len(re.findall(b"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", token))
        class_checks = {
            "mark": token[0] < 128 and not (has_lower or has_upper or has_digit),
            "prefixed": re.search(secret_features._KEY_PREFIX_PATTERN, token.decode()),
            "random": len(token) >= 12
            and num_runs - 1 >= 0.34 * len(token)
            and (has_lower or has_upper)
            and not has_other,
            "mixed": (has_lower or has_upper) and has_digit,
            "number": has_digit,
        }
        shapes.append(
            (
                *flags,
                sum(
                    len(token) >= edge for edge in secret_features._LENGTH_BUCKET_EDGES
                ),
            )
        )
        token_classes.append(
            next(
                (token_class for token_class, passed in class_checks.items() if passed),
                "plain",
            )
        )
        keywords = [
            pattern
            for pattern in secret_features._KEYWORD_PATTERNS
            if re.search(pattern, token.decode(), re.IGNORECASE)
        ]
        roles.append(
            keywords[-1]
            if keywords
            else (
                token[:1]
                if chr(token[0]) in secret_features._PUNCTUATION_MARKS
                else token_classes[-1]
            )
        )
    num_assignments = sum(match[0][:1] in b"=:" for match in matches)
    doc_flags = (
        12 * num_assignments > len(matches),
        12 * token_classes.count("random") > len(matches),
        "PRIVATE KEY-----" in text,
    )
    starts = {m.start() for m in matches}
    ends = {m.end() for m in matches}
    role_at = dict(enumerate(roles)).get
    for i, match in enumerate(matches):
        adjacency = roles[i], match.start() in ends, match.end() in starts
        neighbour_features = [
            (token_classes[i], role_at(i + offset))
            for offset in secret_features._NEIGHBOUR_OFFSETS
        ]
        yield shapes[i], adjacency, (
            role_at(i - 1),
            role_at(i + 1),
        ), *neighbour_features, (token_classes[i], doc_flags)


def test_feature_ids_map_one_to_one_to_reference_features():
    texts = ["", *(plant(generate_text(12, seed), seed)[0] for seed in range(400))]
    features = secret_features.extract_token_features(
        to_large_string_array(texts),
        secret_features.split_tokens(to_large_string_array(texts)),
    )
    reference = zip(
        *(
            token_features
            for text in texts
            for token_features in reference_features(text)
        )
    )
    for feature_ids, reference_values in zip(features.tolist(), reference, strict=True):
        assert (
            len(set(zip(feature_ids, reference_values, strict=True)))
            == len(set(feature_ids))
            == len(set(reference_values))
            > 1
        )


def test_case_insensitive_matching_is_ascii_only():
    assert secret_scan.find_pattern_spans(
        to_large_string_array(["toKen=abcdefgh ſecret=abcdefgh"])
    ) == [[]]


def test_empty_input_or_untrained_model_yields_no_spans(spark):
    examples_df = secret_scan.planted_examples(make_documents_df(spark, []), rows=10)
    untrained_model = secret_scan.fit_secret_tagger(examples_df)
    assert (
        examples_df.isEmpty()
        and secret_scan.find_secrets(
            make_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
    docs_df = make_documents_df(spark, [(1, "key=Zq8vTn2xWb5k"), (2, " ")])
    assert collect_tuples(secret_scan.find_secrets(docs_df, untrained_model)) == [
        (1, []),
        (2, []),
    ]


def test_report_lists_every_pattern_match_in_corpus(spark):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 16),
        ("hex", r"([0-9a-f]+)", 32),
    ]
    rows = {
        row[0]: row[1:]
        for row in collect_tuples(queries.secret_report(spark, get_data_dir("sf0.01")))
    }
    num_tagged_docs = 0
    for doc_id, text in query_duckdb(
        get_data_dir("sf0.01"), "SELECT doc_id, text FROM documents"
    ):
        matches = [
            [
                (*match.span(), kind)
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in patterns
        ]
        expected_spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(sum(matches, []), key=lambda span: span[0])
        ]
        *counts, digest, spans = rows.pop(doc_id)
        assert (
            counts == list(map(len, matches))
            and digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in spans.split(",") if span and not span.startswith("tagged")
        ] == expected_spans
        num_tagged_docs += "tagged" in spans
    assert not rows and num_tagged_docs <= 5


def test_report_assignment_span_covers_name_and_value(spark, tmp_path):
    rows = [
        (1, f'é😀 Token = "{HEX}"'),
        (2, "password=1234567 passwd:12345678"),
        (3, None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_matches = {
        1: (1, 0, 1, "assign:3:44,hex:12:44"),
        2: (1, 0, 0, "assign:17:32"),
        3: (0, 0, 0, ""),
    }
    expected = {
        doc_id: (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (*counts, spans) in expected_matches.items()
    }
    assert {
        row[0]: row[1:5]
        for row in collect_tuples(queries.secret_report(spark, str(tmp_path)))
    } == expected
