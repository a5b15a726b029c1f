"""Column expressions for decoding and parsing raw JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.text import strip_bom
from wardlens.functions.vectorized import gunzip

GZIP_MAGIC = b"\x1f\x8b"

# Require standard quoting, and lift the string length limit so one long value cannot fail a file.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}

# Spark round-trips fractional numbers through doubles. To preserve their original text, wrap them
# as strings in a marker object during parsing.
_EXACT_NUMBER_MARKER = "exact-number-5c0f6a1e9d3b"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)
_MARKED_FLOAT_PATTERN = rf'\{{"{_EXACT_NUMBER_MARKER}":"([^"]++)"\}}'


def body_text(body: Column) -> Column:
    """Decode plain or gzip bytes as UTF-8, or null if corrupt. Only gzip bytes are sent to the UDF."""
    is_gzip = F.substring(body, 1, 2) == F.lit(GZIP_MAGIC)
    decompressed = F.when(is_gzip, gunzip(F.when(is_gzip, body))).otherwise(body)
    return strip_bom(F.try_validate_utf8(decompressed.cast("string")))


def json_elements(
    text: Column, key: str | None = None, source: Column | None = None
) -> Column:
    """Parse a JSON array, or the array under `key` in an object, into an array of strings.

    Returns null if `text` is truncated, has the wrong type or has trailing content. `from_json`
    stops after the first value, so the text is wrapped in an array and followed by a sentinel
    that the input cannot forge. The sentinel is a hash of `text`, or of the `source` column it
    is derived from, which avoids evaluating `text` again for the hash.
    """
    prefix, suffix = (f'{{"{key}":[', "]}") if key else ("[", "]")
    sentinel = F.xxhash64(text if source is None else source).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
    )
    value_type = f"struct<`{key}`: array<string>>" if key else "array<string>"
    parsed = F.from_json(wrapped_json, f"array<{value_type}>", _JSON_OPTIONS)
    validated = F.filter(
        F.array(parsed[key] if key else parsed),
        lambda arrays: (F.size(arrays) == 2) & (F.get(arrays, 1) == F.array(sentinel)),
    )
    return F.get(F.get(validated, 0), 0)


def exact_json_elements(text: Column, key: str | None = None) -> Column:
    """Parse like `json_elements`, preserving numeric literals of any precision or magnitude."""
    marked_json = F.regexp_replace(
        text, _NEXT_FLOAT_PATTERN, f'$1{{"{_EXACT_NUMBER_MARKER}":"$2"}}'
    )
    return F.transform(
        json_elements(marked_json, key, source=text),
        lambda element: F.regexp_replace(element, _MARKED_FLOAT_PATTERN, "$1"),
    )
