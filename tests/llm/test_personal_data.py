"""Tests for PII detection. All names, addresses and numbers here are fictitious."""

import random
import re
from dataclasses import replace
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    listed,
    edge_case_rows,
    random_text,
    sha256,
)
from tests.support import create_df, read_input_rows, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.personal_data import find_personal_data, fit_tagger
from wardlens.llm.pii_examples import generate_annotated_examples
from wardlens.llm.skip_chain import propagate_beliefs
from wardlens.llm.word_forms import Tokens


def digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger()


def tag_entities(tagger, *texts):
    tagged_texts = zip(texts, tagger.tag(pa.array(texts)))
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in tagged_texts
    ]


@pytest.mark.parametrize("skips, error", [([[], []], 1e-9), ([[0, 1], [3, 4]], 0.02)])
def test_belief_propagation_is_exact_on_chains_and_approximate_on_loops(skips, error):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    couplings = rng.normal(0, 0.6, (2, 3, 3))
    edges = [np.array([range(4), range(1, 5)]), np.array(skips, int)]
    unnormalized_marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            coupling[labels[left], labels[right]].sum()
            for coupling, (left, right) in zip(couplings, edges)
        )
        unnormalized_marginals[labels, range(5)] += np.exp(
            scores[labels, range(5)].sum() + pairwise_score
        )
    assert propagate_beliefs(scores, edges, couplings)[0] == pytest.approx(
        unnormalized_marginals / unnormalized_marginals.sum(axis=0), abs=error
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = generate_annotated_examples(500, seed=1)
    expected, predicted = (
        {
            (doc_index, span)
            for doc_index, doc_spans in enumerate(spans_by_doc)
            for span in doc_spans
        }
        for spans_by_doc in (spans, tagger.tag(pa.array(texts)))
    )
    assert (
        len(expected & predicted) / len(predicted) > 0.85
        and len(expected & predicted) / len(expected) > 0.75
    )


def load_handwritten_examples():
    """Return the sentences with annotation markers removed, and the entities in each sentence."""
    lines = (
        Path(__file__)
        .with_name("personal_sentences.txt")
        .read_text("utf-8")
        .splitlines()
    )
    annotated_lines = [line for line in lines if not line.startswith("#")]
    kind_by_marker = {"[": "name", "{": "address"}
    entities = [re.findall(r"([\[{])(.*?)[]}]", line) for line in annotated_lines]
    texts = [re.sub(r"[][{}]", "", line) for line in annotated_lines]
    return texts, [
        [(kind_by_marker[marker], text) for marker, text in line_entities]
        for line_entities in entities
    ]


def test_precision_and_recall_on_handwritten_examples(tagger):
    texts, entities = load_handwritten_examples()
    expected, predicted = (
        {
            (doc_index, entity)
            for doc_index, doc_entities in enumerate(entities_by_doc)
            for entity in doc_entities
        }
        for entities_by_doc in (entities, tag_entities(tagger, *texts))
    )
    assert len(texts) >= 200
    assert (
        len(expected & predicted) / len(predicted) > 0.85
        and len(expected & predicted) / len(expected) > 0.85
    )


def test_handles_hyphens_apostrophes_lowercase_and_trailing_house_numbers(tagger):
    texts = (
        "Dr. Anne-Marie O’Brien's notes",
        "Sie wohnt in Hauptstraße 12.",
        "ask john smith",
    )
    assert tag_entities(tagger, *texts) == [
        [("name", "Anne-Marie O’Brien")],
        [("address", "Hauptstraße 12")],
        [("name", "john smith")],
    ]
    assert tag_entities(tagger, "Police said so. Microsoft said no.") == [[]]


@pytest.mark.parametrize(
    "text",
    [
        "Mr. Okafor rang. Okafor left.",
        "Vantor rose, and Vantor fell.",
        "Ana Brel met BREL and Ana",
        "Brel, 4 Elm Road. Dear Brel,",
    ],
)
def test_tagging_matches_exact_inference_on_short_documents(tagger, text):
    tokens = Tokens.of(pa.array([text]))
    scores, edges = tagger.potentials(tokens)
    labels = np.array(list(product(range(3), repeat=scores.shape[1])))
    sequence_scores = scores[labels, np.arange(scores.shape[1])].sum(
        axis=1, dtype=float
    )
    for coupling, (left, right) in zip(tagger.couplings, edges):
        sequence_scores += coupling[labels[:, left], labels[:, right]].sum(axis=1)
    weights = np.exp(sequence_scores - sequence_scores.max())
    exact_marginals = (
        np.stack([weights @ (labels == label) for label in range(3)]) / weights.sum()
    )
    assert propagate_beliefs(scores, edges, tagger.couplings)[0] == pytest.approx(
        exact_marginals, abs=0.05
    )
    assert tagger.tag(pa.array([text])) == tagger.spans(tokens, exact_marginals, 0.7)


def test_skip_edges_propagate_labels_to_distant_mentions_within_document(tagger):
    text = f"Écrit: we thank Dr. Ana Okafor in Lisbon. {random_text(2000, 0)}. Then Okafor left Lisbon."
    assert tag_entities(tagger, text, "Then Okafor left.") == [
        [("name", "Ana Okafor"), ("name", "Okafor")],
        [],
    ]
    linear_chain_tagger = replace(
        tagger, couplings=tagger.couplings * np.float32([[[1]], [[0]]])
    )
    assert tag_entities(linear_chain_tagger, text) == [[("name", "Ana Okafor")]]


def test_one_unambiguous_mention_labels_all_ambiguous_mentions(tagger):
    ambiguous_text = "and then Okafor left the Tower, " * 50
    assert tag_entities(
        tagger, f"{ambiguous_text} as Mr. OKAFOR does.", ambiguous_text
    ) == [[("name", "Okafor")] * 50 + [("name", "OKAFOR")], []]


def test_fit_tagger_learns_from_labelled_rows(spark):
    rows = [
        (f"Go. badge {n} and {n + 1}", [("badge", 10, 13)]) for n in range(100, 160)
    ]
    labelled_df = create_df(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    assert tag_entities(
        fit_tagger(labelled_df, max_rows=50), "Go. badge 777 and 5"
    ) == [[("badge", "777")]]


def test_pattern_spans_match_reference_and_tagger_only_adds_spans(spark, tagger):
    rng = random.Random(0)
    fragments = [
        "a",
        "_b",
        "@",
        "x.y",
        ".",
        "1",
        "25",
        "0256",
        "1.2.",
        "+1",
        " ",
        "-",
        "(",
        "é",
        "4111 1111 1111 1111",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    pii_text = (
        "Write to jo.tanaka@example.org soon. Jo Tanaka lives at 221 Elm Street now."
    )
    rows = [
        *enumerate([pii_text, "1.2.3." + "0" * 5000 + "4", *fuzz_texts]),
        *edge_case_rows(),
    ]
    actual = collect_sorted_tuples(find_personal_data(documents(spark, rows), tagger))
    pattern_spans = [
        (doc_id, [span for span in spans if span.kind in REFERENCE_PATTERNS])
        for doc_id, spans in actual
    ]
    assert sort_rows(pattern_spans) == sort_rows(
        (doc_id, reference_pattern_spans(text)) for doc_id, text in rows
    )
    assert [(span.kind, pii_text[span.start : span.end]) for span in actual[0][1]] == [
        ("email", "jo.tanaka@example.org"),
        ("name", "Jo Tanaka"),
        ("address", "221 Elm Street"),
    ]
    assert find_personal_data(documents(spark, []), tagger).isEmpty()
    assert collect_sorted_tuples(
        find_personal_data(documents(spark, [(1, None)]), tagger)
    ) == [(1, [])]


def test_personal_data_scan_query_has_no_false_positives(spark, medium_dir):
    def summarize_spans(spans):
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return *counts, sha256(listed(spans)), listed(spans)

    rows = read_input_rows(medium_dir, "documents")
    expected = [
        (row["doc_id"], *summarize_spans(reference_pattern_spans(row["text"])))
        for row in rows
    ]
    assert collect_sorted_tuples(
        queries.personal_data_scan(spark, medium_dir)
    ) == sort_rows(expected)
