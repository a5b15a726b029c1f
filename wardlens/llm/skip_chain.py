"""A skip-chain conditional random field for entity tagging (Sutton and McCallum, 2004).

Each token is a node, connected to its neighbours by chain edges. Skip edges share one potential
and connect the mentions of a word in a document to the mention most likely to be an entity,
regardless of case or distance. Because the graph has cycles, both training and inference compute
marginals with loopy belief propagation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import find_run_starts
from wardlens.llm.word_forms import SHAPES, WORD_CLASSES, Tokens, category_mask

Span = tuple[str, int, int]

# Each template is a conjunction of (token property, relative offset) pairs. The "form" property
# combines a token's shape and word class.
FEATURE_TEMPLATES = (
    *((("word", offset), ("shape", 0)) for offset in range(-3, 3)),
    *((("form", offset), ("shape", 0)) for offset in (-3, -2, -1, 1, 2, 3)),
    *((("form", offset), ("form", 0)) for offset in (-1, 1)),
    (("form", 0),),
    (("shape", 0),),
    (("ending", 0), ("shape", 0)),
    (("shape", -1), ("form", 0), ("shape", 1)),
    (("form", -2), ("shape", -1), ("shape", 0)),
    (("form", -1), ("shape", 0), ("shape", 1)),
    (("form", 2), ("shape", 1), ("shape", 0)),
)

_ROUNDS = 8
_LEARNING_RATE = 0.4
_BATCH_SIZE = 32

# Initial log-potentials for mismatched labels on chain edges and skip edges, respectively.
_INITIAL_COUPLINGS = (-2, -4)

# Including rarer words would only overfit to the names in the training texts.
_MIN_DOC_FREQUENCY = 4

# A word gets skip edges if any of its mentions has at least this unary entity probability.
_SIGNIFICANCE_THRESHOLD = 0.05


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log-potentials by label. Label 0 is non-entity; the rest are the entity types in `kinds`.

    `weights` holds one matrix per feature template, with a row per entity type. `couplings` holds
    the pairwise matrices for chain edges and skip edges.
    """

    kinds: tuple[str, ...]
    words: pa.Array
    endings: pa.Array
    weights: Sequence[np.ndarray]
    couplings: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]], steps: int = 750
    ) -> "SkipChainCrf":
        """Train on annotated texts by maximising the likelihood with mini-batch AdaGrad."""
        entity_types = tuple(
            sorted(
                {
                    entity_type
                    for text_spans in spans
                    for entity_type, _, _ in text_spans
                }
            )
        )
        all_tokens = Tokens.of(pa.array(texts, pa.string()))
        vocabularies = (
            _frequent_values(all_tokens, values)
            for values in (all_tokens.spellings, all_tokens.endings)
        )
        off_diagonal = 1 - np.eye(len(entity_types) + 1, dtype=np.float32)
        model = cls(
            entity_types,
            *vocabularies,
            (),
            np.stack([penalty * off_diagonal for penalty in _INITIAL_COUPLINGS])
        )
        feature_counts = [size for _, size in model._features(all_tokens)]
        model = replace(
            model,
            weights=[
                np.zeros((len(entity_types), size), np.float32)
                for size in feature_counts
            ],
        )
        accumulators = [
            np.full_like(param, 0.1) for param in (*model.weights, model.couplings)
        ]

        def iter_batches() -> Iterator[tuple[Tokens, np.ndarray]]:
            for start in range(0, len(texts), _BATCH_SIZE):
                tokens = Tokens.of(
                    pa.array(texts[start : start + _BATCH_SIZE], pa.string())
                )
                yield tokens, _spans_to_token_labels(
                    tokens, spans[start : start + _BATCH_SIZE], entity_types
                )

        for tokens, labels in islice(cycle(iter_batches()), steps):
            model._learn(
                tokens,
                np.eye(len(entity_types) + 1, dtype=np.float32)[:, labels],
                accumulators,
            )
        return model

    def potentials(self, tokens: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the unary scores, shaped (labels, tokens), and the chain and skip edges."""
        scores = np.zeros((len(self.kinds) + 1, len(tokens.word)), np.float32)
        for (feature_ids, _), weights in zip(self._features(tokens), self.weights):
            scores[1:] += weights.take(feature_ids, axis=1)
        left = np.flatnonzero(tokens.owners[1:] == tokens.owners[:-1])
        return scores, [
            np.stack([left, left + 1]),
            _build_skip_edges(tokens, _softmax(scores)[0]),
        ]

    def tag(self, texts: pa.Array, confidence: float = 0.7) -> list[list[Span]]:
        """Return the entity spans in each text that meet the `confidence` threshold."""
        tokens = Tokens.of(texts)
        marginals, _ = propagate_beliefs(*self.potentials(tokens), self.couplings)
        return self.spans(tokens, marginals, confidence)

    def spans(
        self, tokens: Tokens, marginals: np.ndarray, confidence: float
    ) -> list[list[Span]]:
        """Decode runs of tokens with the same most likely entity type into spans.

        A span is kept if at least one of its tokens meets the `confidence` threshold.
        """
        labels = marginals.argmax(axis=0)
        spans = [[] for _ in tokens.bounds[1:]]
        run_start_flags = np.zeros(len(labels), np.int64)
        run_start_flags[find_run_starts(labels, tokens.owners)] = 1
        # Punctuation is allowed inside a span but trimmed from its ends.
        is_punctuation = category_mask(
            tokens.shapes, SHAPES, "sign", "stop", "comma", "break"
        )
        entity_indices = np.flatnonzero((labels > 0) & ~is_punctuation)
        first_indices = find_run_starts(np.cumsum(run_start_flags)[entity_indices])
        is_confident = (
            np.maximum.reduceat(
                marginals[labels[entity_indices], entity_indices], first_indices
            )
            >= confidence
        )
        first_indices, last_indices = (
            entity_indices[first_indices[is_confident]],
            entity_indices[np.roll(first_indices - 1, -1)[is_confident]],
        )
        row_indices = tokens.owners[first_indices]
        starts = tokens.code_points(row_indices, tokens.starts[first_indices]).tolist()
        ends = tokens.code_points(row_indices, tokens.stops[last_indices]).tolist()
        for row_index, label, start, end in zip(
            row_indices, labels[first_indices], starts, ends
        ):
            spans[row_index].append((self.kinds[label - 1], start, end))
        return spans

    def _features(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each template's per-token feature ids and the size of its feature space."""

        def encode(values: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, int]:
            codes = (
                pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
                + 1
            )
            return codes[tokens.word], len(vocabulary) + 2

        forms = tokens.classes[tokens.word] * len(SHAPES) + tokens.shapes
        properties = {
            "word": encode(tokens.spellings, self.words),
            "ending": encode(tokens.endings, self.endings),
            "shape": (tokens.shapes, len(SHAPES)),
            "form": (forms, len(WORD_CLASSES) * len(SHAPES)),
        }
        text_bounds = np.searchsorted(tokens.starts, tokens.bounds)
        shift_cache = {}
        for template in FEATURE_TEMPLATES:
            feature_ids, size = 0, 1
            for name, offset in template:
                values, cardinality = properties[name]
                if (name, offset) not in shift_cache:
                    shift_cache[name, offset] = _shift_within_text(
                        values.astype(np.intp), offset, text_bounds
                    )
                feature_ids = feature_ids * cardinality + shift_cache[name, offset]
                size = size * cardinality
            yield feature_ids, size

    def _learn(
        self, tokens: Tokens, targets: np.ndarray, accumulators: list[np.ndarray]
    ) -> None:
        """Take one AdaGrad step using observed minus expected feature and label-pair counts."""
        scores, edges = self.potentials(tokens)
        beliefs, expected = propagate_beliefs(scores, edges, self.couplings)
        errors = (targets - beliefs)[1:]
        error_indices = np.flatnonzero(np.abs(errors).sum(axis=0) > 1e-3)
        for (feature_ids, _), weights, accumulator in zip(
            self._features(tokens), self.weights, accumulators
        ):
            active_ids, inverse = np.unique(
                feature_ids[error_indices], return_inverse=True
            )
            for type_index, type_errors in enumerate(errors[:, error_indices]):
                gradient = np.bincount(inverse, type_errors)
                accumulator[type_index, active_ids] += gradient**2
                weights[type_index, active_ids] += (
                    _LEARNING_RATE
                    * gradient
                    / np.sqrt(accumulator[type_index, active_ids])
                )
        observed = np.stack(
            [targets[:, left] @ targets[:, right].T for left, right in edges]
        )
        gradient = observed - expected
        accumulators[-1] += gradient**2
        self.couplings[...] += _LEARNING_RATE * gradient / np.sqrt(accumulators[-1])


def propagate_beliefs(
    scores: np.ndarray, edges: Sequence[np.ndarray], couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing on log-potentials, with one coupling matrix per edge set.

    The first set in `edges` connects nodes to their successors. The second connects hubs to leaves,
    each of which has only one skip edge. Messages from a hub's leaves are averaged so that many
    uninformative mentions cannot outweigh an informative one. Returns the node marginals and, for
    each edge set, the sum of its pairwise marginals.
    """
    (chain_potential, skip_potential), ((left, right), (hubs, leaves)) = (
        np.exp(couplings),
        edges,
    )
    unary = _softmax(scores)
    chain_breaks = np.ones(max(0, scores.shape[1] - 1), bool)
    chain_breaks[left] = False
    chain_breaks = np.flatnonzero(chain_breaks)
    unique_hubs, hub_indices, hub_degrees = np.unique(
        hubs, return_inverse=True, return_counts=True
    )
    from_left = np.ones_like(unary)
    from_right = np.ones_like(unary)
    local = unary.copy()
    to_hub = np.ones((len(unary), len(hubs)))

    def chain_only_beliefs(nodes: np.ndarray) -> np.ndarray:
        return _normalise(unary[:, nodes] * from_left[:, nodes] * from_right[:, nodes])

    def hub_cavity_beliefs() -> np.ndarray:
        return _normalise(
            local[:, hubs] * from_left[:, hubs] * from_right[:, hubs] / to_hub
        )

    for _ in range(_ROUNDS):
        from_left[:, 1:] = chain_potential.T @ _normalise(
            local[:, :-1] * from_left[:, :-1]
        )
        from_right[:, :-1] = chain_potential @ _normalise(
            local[:, 1:] * from_right[:, 1:]
        )
        from_left[:, chain_breaks + 1] = from_right[:, chain_breaks] = 1
        to_hub = skip_potential @ chain_only_beliefs(leaves)
        mean_messages = np.exp(
            [np.bincount(hub_indices, row) / hub_degrees for row in np.log(to_hub)]
        )
        local[:, unique_hubs] = unary[:, unique_hubs] * mean_messages
        local[:, leaves] = unary[:, leaves] * (skip_potential.T @ hub_cavity_beliefs())

    def sum_pairwise_marginals(
        potential: np.ndarray, source: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        return potential * (
            source / (source * (potential @ target)).sum(axis=0) @ target.T
        )

    forward = local * from_left
    backward = local * from_right
    chain_counts = sum_pairwise_marginals(
        chain_potential, forward.take(left, axis=1), backward.take(right, axis=1)
    )
    skip_counts = sum_pairwise_marginals(
        skip_potential, hub_cavity_beliefs(), chain_only_beliefs(leaves)
    )
    return _normalise(forward * from_right), np.stack([chain_counts, skip_counts])


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the scores so products do not become subnormal floats, which are very slow to multiply.
    return _normalise(np.exp(np.maximum(scores - scores.max(axis=0), -30)))


def _build_skip_edges(tokens: Tokens, non_entity_probs: np.ndarray) -> np.ndarray:
    """Connect each word's most likely entity mention to its other mentions in the same text."""
    alphabetic_shapes = SHAPES[SHAPES.index("upper") :]
    is_candidate = category_mask(
        tokens.classes, WORD_CLASSES, "unlisted", "given", "family"
    )
    mentions = np.flatnonzero(
        is_candidate[tokens.word]
        & category_mask(tokens.shapes, SHAPES, *alphabetic_shapes)
    )
    keys = tokens.owners[mentions] * len(tokens.spellings) + tokens.word[mentions]
    linked = np.flatnonzero(
        pc.is_in(
            keys,
            pa.array(keys[non_entity_probs[mentions] <= 1 - _SIGNIFICANCE_THRESHOLD]),
        )
    )
    order = linked[np.lexsort((non_entity_probs[mentions[linked]], keys[linked]))]
    group_starts = find_run_starts(keys[order])
    hubs = np.repeat(order[group_starts], np.diff(group_starts, append=len(order)))
    return mentions[np.stack([hubs, order])[:, hubs != order]]


def _shift_within_text(
    values: np.ndarray, offset: int, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the value `offset` tokens ahead of each token, or 0 if that falls outside its text.

    `text_bounds` holds the token indices of the text boundaries.
    """
    shifted = np.roll(values, -offset)
    pad_indices = (
        text_bounds[:, None] + np.arange(min(0, -offset), max(0, -offset))
    ).ravel()
    shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(values))]] = 0
    return shifted


def _frequent_values(tokens: Tokens, values_by_word: pa.Array) -> pa.Array:
    table = pa.table({"value": values_by_word.take(tokens.word), "text": tokens.owners})
    doc_frequencies = table.group_by("value", use_threads=False).aggregate(
        [("text", "count_distinct")]
    )
    return doc_frequencies.filter(
        pc.field("text_count_distinct") >= _MIN_DOC_FREQUENCY
    )["value"].combine_chunks()


def _spans_to_token_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], entity_types: Sequence[str]
) -> np.ndarray:
    """Label each token with the entity type of the span it starts in, or 0 if there is none."""
    position_keys = tokens.owners << 32 | tokens.code_points(
        tokens.owners, tokens.starts
    )
    labels = np.zeros(len(position_keys), np.intp)
    for row_index, text_spans in enumerate(spans):
        for entity_type, start, end in text_spans:
            token_start, token_stop = np.searchsorted(
                position_keys, [row_index << 32 | start, row_index << 32 | end]
            )
            labels[token_start:token_stop] = 1 + entity_types.index(entity_type)
    return labels
