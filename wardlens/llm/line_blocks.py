"""Main-text extraction based on the line-block text distribution.

Stripping the markup turns a page into a list of lines, with blank lines in place of layout and
navigation. Text lengths are summed over a sliding window of lines. An article appears as a dense
region where the sums reach a threshold, and all text is kept until they drop back to zero. The
article extends across a gap if the text in later regions outweighs the penalty for empty windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import chunk_text_batches
from wardlens.llm.page_layout import lay_out_page


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each page's full `html`.

    Null, empty and boilerplate-only pages produce an empty string; malformed markup is parsed on a
    best-effort basis. If two spans score equally, the first is chosen. Null ids, null URLs and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"),
    )
    return rows.mapInArrow(
        partial(_extract_batches, window=window, surge=surge), rows.schema
    )


def extract_article_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Return the article's text blocks from one page, in order and joined by single spaces.

    A region is dense if `window` lines contain at least `surge` characters. On sparse pages the
    threshold is lowered to half the maximum window sum.
    """
    lines = lay_out_page(html)
    start, stop = find_article_bounds([line.length for line in lines], window, surge)
    # A region's first window only ends on the article's first line, so skip the lines before it.
    article = dropwhile(lambda line: not line.length, lines[start:stop])
    return " ".join(line.text for line in article if line.text)


def find_article_bounds(
    lengths: Sequence[int], window: int, surge: int
) -> tuple[int, int]:
    """Return the start and stop lines of the highest-scoring span of dense regions.

    A span's score is its text length minus a penalty of `surge` characters per empty window.
    """
    prefix_sums = [0, *accumulate(lengths)]
    window_sums = [
        prefix_sums[min(i + window, len(lengths))] - prefix_sums[i]
        for i in range(len(lengths))
    ]
    cum_scores = [
        0,
        *accumulate(
            length if total else -surge for length, total in zip(lengths, window_sums)
        ),
    ]
    best, start = (0, 0), None
    for region_start, region_stop in _find_surges(
        window_sums, threshold=max(1, min(surge, max(window_sums, default=0) / 2))
    ):
        if start is None or cum_scores[region_start] < cum_scores[start]:
            start = region_start
        if (
            cum_scores[region_stop] - cum_scores[start]
            > cum_scores[best[1]] - cum_scores[best[0]]
        ):
            best = start, region_stop
    return best


def _extract_batches(
    batches: Iterable[pa.RecordBatch], window: int, surge: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, 4 << 20):
        texts = [
            extract_article_text(html, window, surge)
            for html in batch["text"].to_pylist()
        ]
        yield batch.set_column(2, "text", pa.array(texts, pa.string()))


def _find_surges(window_sums: list[int], threshold: float) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` for each run of non-zero window sums that reaches the threshold."""
    start, reached_threshold = 0, False
    for i, total in enumerate([*window_sums, 0]):
        reached_threshold |= total >= threshold
        if total == 0:
            if reached_threshold:
                yield start, i
            start, reached_threshold = i + 1, False
