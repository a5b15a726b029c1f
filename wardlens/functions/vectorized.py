"""Vectorized Arrow UDFs for conversions that have no Spark built-in."""

import gzip
import html
import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GUNZIP_BATCH_SIZE = 32

# Eight significant digits already exceed the Unicode range, so further digits are ignored.
_CHAR_REFERENCE_PATTERN = re.compile(
    r"&#0*([0-9]{1,8})[0-9]*;?|&(?:#[xX][0-9A-Fa-f]+;?|[0-9A-Za-z]{1,32};?)?"
)


def normalize_nfkd(text: Column) -> Column:
    """Apply Unicode compatibility decomposition (NFKD)."""
    return F.arrow_udf(_normalize_nfkd_batch, StringType())(text)


def gunzip(body: Column) -> Column:
    """Decompress gzip bytes. Returns null for corrupt or truncated data."""
    return F.arrow_udf(_gunzip_batches, BinaryType())(body)


def to_numeric_entities(markup: Column) -> Column:
    """Rewrite every HTML 5 character reference as equivalent decimal character references."""
    return F.arrow_udf(_number_entities_batch, StringType())(markup)


def _number_entities_batch(pages: pa.Array) -> pa.Array:
    def to_decimal_references(match: re.Match) -> str:
        text = html.unescape(f"&#{match[1]};" if match[1] else match[0])
        return "".join(f"&#{ord(character)};" for character in text)

    return pa.array(
        [
            page and _CHAR_REFERENCE_PATTERN.sub(to_decimal_references, page)
            for page in pages.to_pylist()
        ],
        pages.type,
    )


def _normalize_nfkd_batch(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def _gunzip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # Decompression can expand a batch 20x, so yield small chunks to limit memory use.
    for batch in batches:
        for start in range(0, len(batch), _GUNZIP_BATCH_SIZE):
            chunk = batch.slice(start, _GUNZIP_BATCH_SIZE)
            yield pa.array(map(_gunzip_or_none, chunk.to_pylist()), batch.type)


def _gunzip_or_none(body: bytes | None) -> bytes | None:
    try:
        return None if body is None else gzip.decompress(body)
    except (OSError, EOFError, zlib.error):
        return None
