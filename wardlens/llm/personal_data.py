"""PII detection using regexes for fixed-format entities and a skip-chain CRF for free-form ones.

Each document is tagged independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import flatten_texts, chunk_text_batches
from wardlens.llm.frames import broadcast_model, select_texts
from wardlens.llm.pii_examples import generate_annotated_examples
from wardlens.llm.skip_chain import SkipChainCrf, Span


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each PII kind to (regex, prefilter bytes, validator). Every match contains at least one of the
# prefilter bytes. `(*SKIP)` only prevents a failed run from being retried at each of its characters.
PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        b"@",
        bool,
    ),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", b"0123456789", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", b"0123456789", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", b"+", _is_phone),
}

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(labelled: DataFrame | None = None, max_rows: int = 6000) -> SkipChainCrf:
    """Train the tagger on at most `max_rows` rows of `text` and `spans`.

    If no labelled data is given, train on `max_rows` synthetic examples instead.
    """
    if labelled is None:
        return _fit_default_tagger(max_rows)
    rows = (
        labelled.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .take(max_rows)
    )
    spans = [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]
    return SkipChainCrf.fit([row.text for row in rows], spans)


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, confidence: float = 0.7
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` (`kind`, `start`, `end`) for every row.

    Spans are ordered by start, then by pattern. Offsets are in code points and `end` is exclusive.
    Regex spans are always kept; tagger spans are added only if they start outside them. Null or
    empty text has no spans, and each text is tagged as a single graph regardless of length. Null
    ids and duplicate rows pass through, other columns are ignored, and empty input gives empty
    output.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    return select_texts(docs).mapInArrow(
        partial(_find, tagger=broadcast_tagger, confidence=confidence),
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


@cache
def _fit_default_tagger(texts: int) -> SkipChainCrf:
    return SkipChainCrf.fit(*generate_annotated_examples(texts))


def _find(
    batches: Iterable[pa.RecordBatch], tagger: Broadcast, confidence: float
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, 1 << 18):
        tagged = tagger.value.tag(chunk["text"], confidence)
        spans = map(_merge_spans, _find_pattern_spans(chunk["text"]), tagged)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        )


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    data, offsets = flatten_texts(texts)
    candidate_positions = np.flatnonzero((data >= ord("+")) & (data <= ord("@")))
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, prefilter_bytes, is_valid) in PATTERNS.items():
        hit_positions = candidate_positions[
            np.isin(data[candidate_positions], tuple(prefilter_bytes))
        ]
        for row in np.unique(np.searchsorted(offsets, hit_positions, "right") - 1):
            matches = regex.finditer(pattern, texts[row].as_py())
            spans[row] += [
                (kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for kind, start, end in sorted(matched + tagged, key=lambda span: span[1]):
        if kind in PATTERNS or start >= max_end:
            spans.append((kind, start, end))
            max_end = max(max_end, end)
    return spans
