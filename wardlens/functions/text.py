"""Column expressions for cleaning and normalizing names, labels and codes."""

import re
import unicodedata
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.vectorized import normalize_nfkd, to_numeric_entities

# Portuguese accented letters and their ASCII equivalents, used to build search keys.
ACCENTED_LETTERS = "áàâãéêíóôõúüç"
UNACCENTED_LETTERS = "aaaaeeiooouuc"

# Portuguese particles that stay lowercase within a place name.
NAME_PARTICLES = ("de", "da", "do", "das", "dos", "e", "d'")

_PLAIN_WORDS_PATTERN = r"\A(?:[\w.,/-]++(?: (?!\z))?+)*+\z"

# Entities that decode identically in HTML 4 and 5: most named entities, and numeric references to
# printable characters.
_COMMON_ENTITY_NAMES = "|".join(
    name for name, code in name2codepoint.items() if html5[f"{name};"] == chr(code)
)
_COMMON_ENTITY_CODES = (
    "3[2-9]|[4-9][0-9]|1[016-9][0-9]|12[0-6]|[2-9][0-9]{2}|[1-9][0-9]{3}"
)
_RARE_ENTITY_PATTERN = (
    rf"&(?=[#0-9A-Za-z])(?!(?:{_COMMON_ENTITY_NAMES}|#(?:{_COMMON_ENTITY_CODES}));)"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|\s(?<!\s\s)\s*+\z", "")


def default_if_empty(text: Column, label: str) -> Column:
    """Replace null or empty `text` with `label`."""
    return F.when(text != "", text).otherwise(label)


def strip_bom(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools prepend to UTF-8 files."""
    return F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))


def search_key(text: Column) -> Column:
    """Normalize a label to lowercase ASCII letters and digits so that spelling variants match."""
    normalized = F.translate(F.lower(text), ACCENTED_LETTERS, UNACCENTED_LETTERS)
    return F.regexp_replace(normalized, "[^a-z0-9]+", "")


def to_search_key(name: str) -> str:
    """Apply the `search_key` normalization to a Python string, such as a query parameter."""
    normalized = name.lower().translate(
        str.maketrans(ACCENTED_LETTERS, UNACCENTED_LETTERS)
    )
    return re.sub("[^a-z0-9]+", "", normalized)


def strip_accents(text: Column) -> Column:
    """Apply NFKD normalization and remove combining marks, preserving case."""
    return _strip_combining_marks(normalize_nfkd(text))


def contains_normalized(text: Column, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case and accents in both."""
    search_term = _strip_combining_marks(
        F.lit(unicodedata.normalize("NFKD", substring))
    )
    return F.lower(strip_accents(text)).contains(F.lower(search_term))


def title_case(text: Column) -> Column:
    """Capitalize each word of a place name, except for particles after the first word."""

    def capitalize_word(word: Column, index: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        )
        return F.when((index > 0) & word.isin(*NAME_PARTICLES), word).otherwise(
            capitalized
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\S+"), 0)
    return F.array_join(F.transform(words, capitalize_word), " ")


def with_common_entities(markup: Column) -> Column:
    """Normalize HTML entities for `html_to_text`. Only markup with rare ones is sent to the UDF."""
    has_rare_entity = markup.rlike(_RARE_ENTITY_PATTERN)
    return F.coalesce(to_numeric_entities(F.when(has_rare_entity, markup)), markup)


def html_to_text(markup: Column) -> Column:
    """Replace tags with spaces, decode entities, then collapse and trim whitespace.

    `markup` must be the output of `with_common_entities`, or a fragment of it. This step uses no
    Python UDF, so it also works inside higher-order function lambdas.
    """
    without_tags = F.regexp_replace(markup, "<[^>]++>", " ")
    decoded = F.when(markup.contains("&"), _decode_entities(without_tags)).otherwise(
        without_tags
    )
    text = F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))
    # Fast path: most table cells are already plain text.
    return F.when(markup.rlike(_PLAIN_WORDS_PATTERN), markup).otherwise(text)


def split_code_name(label: Column) -> tuple[Column, Column]:
    """Split '350010 VILA NOVA' into code and name. Without a leading code, the code is ''."""
    pattern = r"(?s)\A(?:([0-9]{2,11}) (?=.))?(.*)"
    return F.regexp_extract(label, pattern, 1), F.regexp_extract(label, pattern, 2)


def strip_check_digit(code: Column) -> Column:
    """Drop the check digit from an IBGE municipality code to get the join key all sources share."""
    return F.left(code, F.length(code) - 1)


def short_chapter_label(label: Column, width: int = 44) -> Column:
    """Remove the numeral prefix from a diagnosis chapter name and truncate it to fit a chart axis."""
    return F.substring(F.element_at(F.split(label, r"\. ", 2), -1), 1, width)


def _strip_combining_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{M}+", "")


def _decode_entities(text: Column) -> Column:
    """Decode HTML 4 entities in the JVM, using the Commons Text library bundled with Spark."""
    decoder_class = F.lit("org.apache.commons.text.StringEscapeUtils")
    return F.reflect(decoder_class, F.lit("unescapeHtml4"), text)
