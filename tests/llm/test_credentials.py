"""Tests for secret scanning. All keys, passwords and hosts in this file are fake."""

import random
import re

from tests.llm.corpus import documents, sort_rows, listed, edge_case_rows, sha256
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.credentials import RULES, SCOPE_BREAK_PATTERN, SECRET, find_secrets

KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "Zx9" * 13 + "Q"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "secret",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "abcdef01",
        "AKIA",
        "XY12Z34",
        "𝄞",
        "\n\n",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, [3] * 9 + [12, 3, 8, 1, 1], k=60))
        for _ in range(400)
    ]
    rows = [
        *enumerate(
            [*fuzz_texts, "token=secret: abcdefghijklmnop", "é 0123456789abcdef" * 5000]
        ),
        *edge_case_rows(),
    ]
    rows += [rows[0], (None, fuzz_texts[1])]
    actual = [
        (doc_id, [span[:3] for span in spans if not span.weak])
        for doc_id, spans in find_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_strong_spans(text)) for doc_id, text in rows
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user=ada host=db.example.org": [],
        "password=abc123": [],
        f"{KEY_ID} {FAKE_SECRET}": [("access", KEY_ID), ("random", FAKE_SECRET)],
        f"{FAKE_SECRET}{' ' * 200}{KEY_ID}": [
            ("random", FAKE_SECRET),
            ("access", KEY_ID),
        ],
        f"{FAKE_SECRET}{' ' * 201}{KEY_ID}": [("access", KEY_ID)],
        f"{KEY_ID}\n \n{FAKE_SECRET}": [("access", KEY_ID)],
        "user=ada\n[other]\npwd=abc123": [],
        "user=ada pwd=${SECRET}": [],
        "é user: ada\npwd: abc123\npostgres://db.example.org/x": [
            ("identifier", "user: ada"),
            ("password", "pwd: abc123"),
            ("endpoint", "postgres://db.example.org/x"),
        ],
        "client_id=shop token=zzzzzzzzzzzz": [
            ("identifier", "client_id=shop"),
            ("assign", "token=zzzzzzzzzzzz"),
        ],
    }
    actual = collect_sorted_tuples(find_secrets(documents(spark, enumerate(cases))))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, (_, spans) in zip(cases, actual)
    } == cases


def brute_force_linked_parts(text, max_distance):
    scope_breaks = [
        match.start() for match in re.finditer(SCOPE_BREAK_PATTERN, text, re.ASCII)
    ]
    candidates = [
        (rule, *match.span(), sum(offset < match.start() for offset in scope_breaks))
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.valid, match[0], re.ASCII)
    ]
    for rule, start, end, scope in sorted(
        candidates, key=lambda candidate: candidate[1]
    ):
        in_scope = [candidate[:3] for candidate in candidates if candidate[3] == scope]
        is_covered = any(
            not other_rule.weak and other_start <= start and end <= other_end
            for other_rule, other_start, other_end in in_scope
        )
        has_complement = any(
            (other_rule.role == SECRET) != (rule.role == SECRET)
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            for other_rule, other_start, other_end in in_scope
        )
        if not rule.weak or (has_complement and not is_covered):
            yield rule.kind, start, end, rule.weak


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        KEY_ID,
        FAKE_SECRET,
        "user=ada",
        "pwd=abc123",
        "token=" + "z" * 12,
        "host=db",
        "ssh://x.y",
    ]
    separators = [
        "",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[next]",
        *(" é".ljust(width) for width in range(18, 23)),
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(12))
        for _ in range(300)
    ]
    actual = collect_sorted_tuples(
        find_secrets(documents(spark, enumerate(texts)), reach=20)
    )
    assert actual == [
        (doc_id, [*brute_force_linked_parts(text, 20)])
        for doc_id, text in enumerate(texts)
    ]
    assert sum(span.weak for _, spans in actual for span in spans) > 300


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_secret_scan_query_matches_reference(spark, medium_dir):
    def compute_expected_columns(spans):
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return *counts, sha256(listed(spans)), listed(spans)

    rows = read_input_rows(medium_dir, "documents")
    expected = [
        (row["doc_id"], *compute_expected_columns(reference_strong_spans(row["text"])))
        for row in rows
    ]
    assert collect_sorted_tuples(queries.secret_scan(spark, medium_dir)) == sort_rows(
        expected
    )
