"""Tests for the text, number, period and payload column expressions."""

import gzip
import html
import math
from decimal import Decimal
from fractions import Fraction
from functools import partial
from html.entities import html5

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from wardlens.functions import numbers, payloads, periods, text
from wardlens.functions.numbers import Rounding


def assert_maps_to_expected(spark, column_fn, cases: dict, data_type: str = "string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    actual = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_parses_brazilian_number_format(spark):
    valid = {
        "1.234,5": 1234.5,
        "1.455.269": 1455269,
        "0,00": 0,
        "1.5": 15,
        "-4,7": -4.7,
        "+3": 3,
    }
    invalid = dict.fromkeys(
        ["-", "..", "...", "", "abc", "12d", "NaN", "1e3", "1,2,3", "1\n", None]
    )
    assert_maps_to_expected(spark, numbers.parse_br_number, valid | invalid)


def test_format_br_integer_truncates_and_adds_thousands_separators(spark):
    cases = {1234567.9: "1.234.567", 999.0: "999", -1000.0: "-1.000", None: None}
    assert_maps_to_expected(spark, numbers.format_br_integer, cases, "double")


def test_truncated_count_returns_null_for_nan_and_infinity(spark):
    cases = {
        12.9: 12,
        -0.5: 0,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    assert_maps_to_expected(spark, numbers.truncated_count, cases, "double")


def test_parses_numeric_strings(spark):
    integer_cases = {
        "12": 12,
        "12.0": 12,
        "3.5E9": 3_500_000_000,
        "1.5": None,
        "SIM": None,
        "1d": None,
    }
    assert_maps_to_expected(spark, numbers.parse_whole, integer_cases)
    assert_maps_to_expected(
        spark, numbers.parse_double, {"-20.5": -20.5, "NaN": None, "1f": None, "": None}
    )


def test_fits_decimal_requires_lossless_cast(spark):
    valid = dict.fromkeys(["0", "-999.99", "+1.50000", "0000012", "0.0"], True)
    invalid = dict.fromkeys(["1000", "0.125", "1.", ".5", "1e2", "-", ""], False)
    assert_maps_to_expected(
        spark, lambda value: numbers.fits_decimal(value, 5, 2), valid | invalid
    )


def test_clip_preserves_null(spark):
    cases = {-1.0: 0.0, 0.5: 0.5, 7.0: 1.0, None: None}
    assert_maps_to_expected(
        spark, lambda value: numbers.clip(value, 0.0, 1.0), cases, "double"
    )


EXACT_ROUNDING = {
    Rounding.HALF_EVEN: round,
    Rounding.HALF_AWAY: lambda x: int(x + Fraction(1 if x > 0 else -1, 2)),
    Rounding.FLOOR: math.floor,
}

# (cents, divisor) pairs on a rounding boundary or one cent from it, with divisors up to 10 ** 24.
near_rounding_boundaries = st.builds(
    lambda half_units, divisor, offset: (half_units * divisor // 2 + offset, divisor),
    st.integers(-(10**7), 10**7),
    st.integers(-50, 50) | st.integers(-(10**24), 10**24),
    st.integers(-1, 1),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(near_rounding_boundaries, min_size=40, max_size=120))
@example([(805, 2), (815, 2), (-1, 1000), (201, 2), (535, 2), (5, 0)])
def test_exact_ratio_matches_fraction_rounding(spark, cents_and_divisors):
    rows = [(f"{cents}E-2", divisor) for cents, divisor in cents_and_divisors]
    df = create_df(spark, "amount decimal(34,2), divisor decimal(25,0)", rows)
    ratios = (
        numbers.exact_ratio("amount", "divisor", 2, rounding=mode)
        for mode in EXACT_ROUNDING
    )
    for (cents, divisor), actual in zip(
        cents_and_divisors, df.select(*ratios).collect()
    ):
        expected = [
            round_fn(Fraction(cents, divisor)) / 100 if divisor else None
            for round_fn in EXACT_ROUNDING.values()
        ]
        assert list(map(repr, actual)) == list(map(repr, expected))


def test_as_decimal_avoids_float_representation_error():
    assert numbers.as_decimal(0.05) == Decimal("0.05")


def test_normalize_period_handles_month_name_variants(spark):
    variants = ["2026/Fev", "2026/fevereiro", "2026/\xa0 FEV ", "2026/Fev/x"]
    february = dict.fromkeys(variants, "2026-02")
    unknown = dict.fromkeys(
        ["2026/xyz", "2026/", "2026/Fe", "2026/02", "2026//Fev"], "2026-01"
    )
    others = {
        "2026/Dez": "2026-12",
        "2026-03": "2026-03",
        "": "",
        "/Mar": "-03",
        None: None,
    }
    assert_maps_to_expected(
        spark, periods.normalize_period, february | unknown | others
    )


def test_extracts_period_from_file_name(spark):
    valid = {
        "nixa2406.dbf": "2024-06",
        "NIXA2512.DBF": "2025-12",
        "x123456.dbf": "2034-56",
    }
    invalid = dict.fromkeys(
        ["reenvio.dbf", "nixa2503.dbf.tmp", "406.dbf", "2406xdbf", "", None]
    )
    assert_maps_to_expected(spark, periods.period_of_file, valid | invalid)


def test_strip_trims_unicode_whitespace(spark):
    cases = {
        "\t a  b\xa0\n": "a  b",
        "\N{EM SPACE}": "",
        "a ": "a",
        "a": "a",
        None: None,
    }
    assert_maps_to_expected(
        spark, text.strip, cases | {f"a{' ' * 200_000}b ": f"a{' ' * 200_000}b"}
    )


def test_splits_label_into_code_and_name(spark):
    cases = {
        "123456 VILA NOVA": ["123456", "VILA NOVA"],
        "12345678901 X": ["12345678901", "X"],
        "123456789012 X": ["", "123456789012 X"],
        "7 X": ["", "7 X"],
        "3500": ["", "3500"],
    }
    assert_maps_to_expected(
        spark, lambda label: F.array(*text.split_code_name(label)), cases
    )


def test_strip_accents_preserves_case(spark):
    cases = {
        "São": "Sao",
        "Sa\N{COMBINING TILDE}o": "Sao",
        "1º ÁGUA": "1o AGUA",
        "ﬁm": "fim",
    }
    assert_maps_to_expected(spark, text.strip_accents, cases | {None: None})


def test_title_case(spark):
    cases = {
        "SAO  JOAO\tDA SERRA": "Sao Joao da Serra",
        "DO VALE": "Do Vale",
        "VILA D'OESTE": "Vila D'oeste",
        "VILA D' OESTE-MIRIM": "Vila d' Oeste-mirim",
        " ": "",
    }
    assert_maps_to_expected(spark, text.title_case, cases)


def test_search_key(spark):
    cases = {"Clínica (2)": "clinica2", "AÇÃO": "acao", "Ñandu": "andu", "--": ""}
    assert_maps_to_expected(spark, text.search_key, cases)


def decoded(markup):
    return text.html_to_text(text.with_common_entities(markup))


def test_html_to_text(spark):
    cases = {
        "<B>1.234</B>&nbsp;\n": "1.234",
        "a<BR>b": "a b",
        "a b ": "a b",
        "Munic&iacute;pio &#237; &#xED;": "Município í í",
        "&lt;B&gt; &amp;lt;": "<B> &lt;",
        "d&apos;Oeste&nbsp e&#32f &notin; R&D": "d'Oeste e f ∉ R&D",
        "1 < 2": "1 < 2",
        "350010&nbsp;S&Atilde;O X&#99999999;": "350010 SÃO X\N{REPLACEMENT CHARACTER}",
        "1&period;234 &AMP; &#150;": "1.234 & \N{EN DASH}",
        '<a href="?a=1&amp">x</a> &&#1;amp;': "x &amp;",
        "&#" + "9" * 5000: "\N{REPLACEMENT CHARACTER}",
    }
    assert_maps_to_expected(spark, decoded, cases)


def test_entity_decoding_matches_html5(spark):
    code_points = [*range(1100), 0x2003, 9999, 0xD800, 0xFFFE, 0x1F600, 0x110000]
    references = [
        *html5,
        *(f"#{n};" for n in code_points),
        *(f"#x{n:X}" for n in range(120, 170)),
    ]
    cells = [f"&eacute;&{reference}z" for reference in references]
    assert_maps_to_expected(
        spark, decoded, {cell: " ".join(html.unescape(cell).split()) for cell in cells}
    )


def test_common_entities_pass_through_for_jvm_decoding(spark):
    common_markup = "S&Atilde;O &amp; &#237; & "
    assert_maps_to_expected(
        spark,
        text.with_common_entities,
        {common_markup: common_markup, "&AMP;": "&#38;"},
    )


def test_short_chapter_label(spark):
    cases = {"IV. Um. Dois": "Um. Dois", "Cap 22": "Cap 22", "I. " + "x" * 50: "x" * 44}
    assert_maps_to_expected(spark, text.short_chapter_label, cases)


def test_body_text_handles_plain_gzip_and_corrupt_payloads(spark):
    compressed = gzip.compress("[é]".encode())
    readable = {b"[1]": "[1]", compressed: "[é]", b"\xef\xbb\xbf[]": "[]", b"": ""}
    # Deliberately corrupted for the test.
    corrupt = dict.fromkeys(
        [compressed[:-5], compressed[:10] + b"\xff" * 20, b"\xe9", None]
    )
    assert_maps_to_expected(spark, payloads.body_text, readable | corrupt, "binary")


def test_decompression_preserves_row_alignment(spark):
    cases = {gzip.compress(str(i).encode()): str(i) for i in range(1000)}
    assert_maps_to_expected(spark, payloads.body_text, cases, "binary")


@pytest.mark.parametrize(
    "whole, key, value",
    [
        ('[{"a":[1]}, "b", 23]', None, ['{"a":[1]}', "b", "23"]),
        ('{"e": [{"a":{}}, 2.5], "f": [3]}', "e", ['{"a":{}}', "2.5"]),
    ],
)
@pytest.mark.parametrize(
    "parse", [payloads.json_elements, payloads.exact_json_elements]
)
def test_truncated_or_malformed_json_parses_to_null(spark, parse, whole, key, value):
    truncated = [whole[:length] for length in range(len(whole))]
    suffixes = (
        " junk",
        "]",
        "}",
        ",{}",
        whole,
        ',"x":1',
        "}] junk",
        f",{whole}] junk",
        f",{whole}",
    )
    malformed = [
        whole.replace('"', "'"),
        whole.replace("2", "02.0"),
        whole.replace('"a"', "1.5"),
    ]
    invalid = dict.fromkeys(
        [*truncated, *(whole + suffix for suffix in suffixes), *malformed, "7", None]
    )
    assert_maps_to_expected(
        spark, partial(parse, key=key), {whole: value, f" {whole}\n": value} | invalid
    )


def test_parse_double_returns_null_for_non_finite_values(spark):
    assert_maps_to_expected(
        spark, numbers.parse_double, {"-1e2": -100, "1e999": None, "Infinity": None}
    )
