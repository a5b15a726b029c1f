"""Tests for display names and free-text label resolution."""

import re
import unicodedata

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    read_input_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from wardlens.operators.labels import resolve_labels
from wardlens.plans import star_schema


def spellings(municipality: dict) -> dict:
    decomposed = unicodedata.normalize("NFKD", municipality["municipio"])
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).strip()
    word_start_pattern = r"^.|(?<= )(?!(?:de|das?|dos?|e|d')(?: |$))."
    normalized = (
        municipality["municipio"]
        .lower()
        .translate(str.maketrans("áàâãéêíóôõúüç", "aaaaeeiooouuc"))
    )
    return {
        "codigo": municipality["codigo"],
        "sem_acentos": unaccented,
        "titulo": re.sub(
            word_start_pattern,
            lambda m: m[0].upper(),
            " ".join(unaccented.lower().split()),
        ),
        "chave_busca": "".join(re.findall("[a-z0-9]", normalized)),
    }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_display_names_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        spellings(municipality)
        for municipality in read_input_rows(data_dir, "ibge_municipios")
    ]
    assert_same_rows(
        collect_dicts(star_schema.display_names(spark, data_dir)), expected
    )


def test_exact_match_takes_precedence_over_earlier_substring_match(spark):
    options = [("1", "Clínica geral"), ("2", "Clínica"), ("3", "Geral"), ("4", "--")]
    raw_labels = [
        ("CLINICA",),
        ("CLINICA",),
        ("clín.",),
        ("ca ge",),
        ("?",),
        ("outra",),
        (None,),
    ]
    resolved_df = resolve_labels(
        create_df(spark, "label string", raw_labels),
        "label",
        create_df(spark, "chave string, rotulo string", options),
    )
    assert collect_sorted_tuples(resolved_df) == [
        ("?", "", None, "sem_opcao", 1),
        ("CLINICA", "clinica", "Clínica", "exato", 2),
        ("ca ge", "cage", "Clínica geral", "parcial", 1),
        ("clín.", "clin", "Clínica geral", "parcial", 1),
        ("outra", "outra", None, "sem_opcao", 1),
    ]
