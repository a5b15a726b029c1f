"""Synthetic edge-case data: ties, rounding boundaries, negatives, nulls, duplicates and skew."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

from tests.support import RECEIVED_AT, landed, write_inputs

MONTH_LABELS = [f"2024/{name}" for name in "Jul Ago Set Out Nov Dez".split()] + [
    f"2025/{name}" for name in "Jan Fev Mar Abr Mai Jun".split()
]
FEBRUARY_VARIANTS = ["2025/fev", "2025/Fevereiro", "2025/ Fev ", "2025-02"]
IRREGULAR_MONTH_LABELS = [*FEBRUARY_VARIANTS, "2025/Ign", "2025/", "2024/dez/x"]
MUNICIPALITY_CODES = [f"35{number:08d}" for number in range(80)]
INVALID_CODES = [None, "", "3599999999", "0100000001", " 3500000001"]


def write_edge_case_inputs(folder: Path) -> str:
    """Write the edge-case input tables. Values are drawn from short lists to make ties common."""
    rng = random.Random(7)
    choice = rng.choice
    names = [
        " São José\t",
        "SA\N{COMBINING TILDE}O Roque",
        'Vila "A", Velha',
        "\xa0",
        "x" * 121,
    ]
    regions = ["Vale do Rio", "VÁLE alto", "Serra", "Serra ", "", None]
    bed_counts = [0, -1, 2, 8, 20, 25, 40]
    stay_lengths = [4.02, 4.03, 7.99, 8, 19.99, 20, 36.5, None]
    states = [("35", "Alto"), ("33", "alto"), ("12", "Y" * 61), ("1", ""), ("2", None)]
    counts = [
        0.0,
        40.0,
        50.0,
        73.0,
        73.9,
        160.0,
        200.0,
        365.0,
        -5.0,
        None,
        math.nan,
        math.inf,
    ]

    def generate_cells(categories: list, values: list) -> list[tuple]:
        rows = [
            (code, "any", category, choice(values))
            for code in MUNICIPALITY_CODES[5:] + INVALID_CODES
            for category in rng.sample(categories, choice([2, 5, 8, len(categories)]))
        ]
        return rows + rng.sample(rows, 50) + [rows[40]] * (len(rows) // 2)

    chapters = [f"Cap {n:02d}" for n in (1, 2, 3, 10, 11, 12, 22)]
    irregular_chapters = [" Cap 01\xa0", "cap 01", "Total", "NaN", "", None]
    return write_inputs(
        folder,
        ibge_municipios=[
            (c, c + "1", choice(names), "Sede", choice(regions), None)
            for c in MUNICIPALITY_CODES
        ],
        ibge_populacao=[
            (
                c,
                c + "1",
                None,
                choice([0, -1, 800, 16_000, 100_000, 320_000]),
                choice([2024, None]),
            )
            for c in MUNICIPALITY_CODES[3:] + ["3599999999"]
        ],
        cnes_leitos=[
            (c, None, choice([0, 10, 40]), choice(bed_counts))
            for c in MUNICIPALITY_CODES[:-3]
        ],
        sih_internacoes_mes=generate_cells(
            MONTH_LABELS + IRREGULAR_MONTH_LABELS, counts
        ),
        sih_valor_mes=generate_cells(
            MONTH_LABELS + IRREGULAR_MONTH_LABELS,
            [0, 1, 0.25, 50_000, 125_000.5, -3, None],
        ),
        sih_permanencia_mes=generate_cells(
            MONTH_LABELS + IRREGULAR_MONTH_LABELS, stay_lengths
        ),
        sih_cid_capitulo=generate_cells(chapters + irregular_chapters, counts),
        sih_uf_mes=[
            (choice([code, code, None]), state, month, choice(counts))
            for code, state in states
            for month in MONTH_LABELS + IRREGULAR_MONTH_LABELS
        ],
        sih_aih=_generate_admissions(rng),
        arquivos_brutos=_generate_landed_files(rng),
        cnes_paginas=_generate_registry_pages(rng),
        vocabulario=[
            (
                "Cap 01",
                "capitulo",
                "I. Primeiro grupo, de nome longo. Bem mais longo que um eixo",
            ),
            ("Cap 02", "capitulo", "II. Segundo"),
            ("Cap 10", "capitulo", "X. Décimo"),
            ("Esp 01", "especialidade", "Clínica de adultos"),
            ("Esp 02", "especialidade", "Clínica"),
            ("Esp 03", "especialidade", "Leito-dia"),
        ],
    )


def _generate_admissions(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    file_names = [f"nixa{24 + m // 12}{m % 12 + 1:02d}.dbf" for m in range(3, 18)]
    file_names += [
        "NIXA2506.DBF",
        "reenvio.dbf",
        "nixa2503.dbf.tmp",
        "2025-06",
        "2099-01",
    ]
    rows = [
        (
            admission_id,
            version,
            choice(file_names),
            choice(
                MUNICIPALITY_CODES[:12] + [MUNICIPALITY_CODES[0]] * 8 + INVALID_CODES
            ),
            choice(
                ["Cap 10", "Cap 10", "Cap 01", "Cap 21", "Cap 22", "cap 10", "", None]
            ),
            choice(["0-19", "20-59", "", None]),
            choice(["F", "F", "M", "f", None]),
            choice(
                ["CLINICA", "clín.", "Leito dia", "adulto", "--", "", "outra", None]
            ),
            choice([0, 1, 14, 18, 19, 40, None]),
            choice([0.01, 100, 2500.55, None]),
            datetime(2025, choice([3, 4, 5, 6]), 1),
        )
        for admission_id in range(3000)
        for version in rng.sample([1, 2, 3], choice([1, 1, 2, 3]))
    ]
    return rows + rng.sample(rows, 100) + [rows[0]] * 2500


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    values_by_column = {
        "codigo": MUNICIPALITY_CODES + ["", "3599999999"],
        "periodo": [
            "2025-07",
            "2025-07",
            " 2025-06",
            '"2025-05"',
            "2024-07",
            "2025/Jul",
        ],
        "internacoes": ["0", "12.0", "+400", "900", "", "1.5", "n/d"],
        "valor_total": ["10.50", '"99"', "1e3", '"1.234,5"', "", "7", "0.125"],
        "media_permanencia": ["4", "25.00", "8.5", "", "1234567"],
    }
    files = [landed(0, "csv", "fato_mensal", None)]
    for file_id in range(1, 5):
        header = rng.sample(list(values_by_column), len(values_by_column))
        lines = [
            [choice(values_by_column[name]) for name in header] + ["extra"]
            for _ in range(150)
        ]
        rows = [header, *(line[: choice([5] * 8 + [0, 3, 6])] for line in lines)]
        body = choice(["\n", "\r\n"]).join(map(",".join, rows))
        files.append(landed(file_id, "csv", "fato_mensal", body.encode()))
    return files


def _generate_registry_pages(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def generate_facility() -> dict:
        facility_id = rng.randrange(150)
        return {
            "codigo_cnes": choice(
                [facility_id, facility_id, 7, f"00{facility_id}", None, "x1", 2.5]
            ),
            "codigo_municipio": choice(
                [
                    int(choice(MUNICIPALITY_CODES)),
                    choice(MUNICIPALITY_CODES),
                    int(MUNICIPALITY_CODES[0]),
                    None,
                ]
            ),
            "nome_fantasia": choice([f'Casa "{facility_id}"\nNova', " ", None]),
            "estabelecimento_possui_centro_cirurgico": choice([0, 1, "1", "SIM", None]),
            "latitude_estabelecimento_decimo_grau": choice([-20.5, "-21.25", "norte"]),
        }

    def generate_body() -> str | None:
        valid_json = json.dumps(
            {"estabelecimentos": [generate_facility() for _ in range(rng.randrange(5))]}
        )
        return choice([valid_json] * 6 + [valid_json[:-1], '{"erro": "x"}', None])

    return [
        (
            page,
            choice(MUNICIPALITY_CODES),
            choice([5, 7, 73, 2]),
            choice([0, 20, 400]),
            RECEIVED_AT,
            generate_body(),
        )
        for page in range(300)
    ]
