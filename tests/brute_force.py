"""Brute-force, single-machine reference implementations for logic that SQL cannot express."""

import gzip
import html
import json
import re
from decimal import Decimal
from itertools import takewhile

import numpy as np

from tests.support import read_input_rows


def parse_page_rows(body: bytes | None) -> dict[int, list[str]]:
    """Parse an HTML table into lists of cell text keyed by row number. Row 0 is the header."""
    tokens = re.findall(r"<[^>]+>|[^<]+|<", (body or b"").decode("latin-1"))
    start_indices = [
        i
        for tag in ("<thead", "<tr")
        for i, t in enumerate(tokens)
        if _matches_tag(t, tag)
    ]
    tokens = tokens[start_indices[0] :] if start_indices else []
    rows = []
    for token in takewhile(lambda t: not _matches_tag(t, "</table"), tokens):
        if _matches_tag(token, "<tr"):
            rows.append({"cells": [], "heading": False, "footer": False})
        elif rows:
            row = rows[-1]
            row["heading"] |= _matches_tag(token, "<th")
            row["footer"] |= 'class="rodape' in token.lower()
            if _matches_tag(token, "<td") or _matches_tag(token, "<th"):
                row["cells"].append("")
            elif row["cells"]:
                row["cells"][-1] += " " if token[0] + token[-1] == "<>" else token
    cells_by_row = {}
    for row in rows:
        texts = (" ".join(html.unescape(cell).split()) for cell in row["cells"])
        cells = [text for text in texts if text or 0 in cells_by_row]
        if cells and not row["footer"]:
            cells_by_row.setdefault(
                0 if row["heading"] else max(cells_by_row, default=0) + 1, cells
            )
    return cells_by_row


def page_cells(data_dir: str) -> list[dict]:
    return [
        {
            "arquivo_id": file["arquivo_id"],
            "linha": row_number,
            "posicao": position,
            "texto": text,
        }
        for file in _files(data_dir, "html")
        for row_number, cells in parse_page_rows(file["corpo"]).items()
        for position, text in enumerate(cells, start=1)
    ]


def admission_cells(data_dir: str) -> list[dict]:
    records = []
    for file in _files(data_dir, "html"):
        if not file["tipo"].startswith("leitos"):
            header = parse_page_rows(file["corpo"]).get(0, [])
            for row_number, code, name, cells in _parse_municipalities(
                file, "Morbidade Hospitalar"
            ):
                row = {
                    "arquivo_id": file["arquivo_id"],
                    "linha": row_number,
                    "tipo": file["tipo"],
                }
                row |= {"codigo": code, "nome": name}
                records += [
                    dict(
                        row, posicao=position, coluna=column, valor=_parse_number(text)
                    )
                    for position, (column, text) in enumerate(
                        zip(header, cells), start=1
                    )
                    if position > 1
                    and column.lower() != "total"
                    and _parse_number(text) is not None
                ]
    return records


def beds(data_dir: str) -> list[dict]:
    files = [
        file for file in _files(data_dir, "html") if file["tipo"].startswith("leitos")
    ]
    latest_period = max(file["competencia"] for file in files)
    rows_by_code = {}
    for file in sorted(
        (f for f in files if f["competencia"] == latest_period), key=lambda f: f["tipo"]
    ):
        for _, code, name, cells in _parse_municipalities(file, "CNES"):
            if code and cells[1:]:
                default_row = {
                    "codigo": code,
                    "municipio": name,
                    "leitos_existentes": 0,
                    "leitos_sus": 0,
                }
                rows_by_code.setdefault(code, default_row)[file["tipo"]] = int(
                    _parse_number(cells[-1]) or 0
                )
    return list(rows_by_code.values())


def territory(data_dir: str) -> list[dict]:
    def get_nested_name(element: dict, *path: str) -> str:
        for key in (*path, "nome"):
            element = element.get(key) if isinstance(element, dict) else None
        return element or ""

    rows = [
        {
            "codigo": str(element["id"])[:-1],
            "codigo_ibge": str(element["id"]),
            "municipio": element.get("nome"),
            "regiao_imediata": get_nested_name(element, "regiao-imediata"),
            "regiao_intermediaria": get_nested_name(
                element, "regiao-imediata", "regiao-intermediaria"
            ),
            "mesorregiao": get_nested_name(element, "microrregiao", "mesorregiao"),
        }
        for file in _files(data_dir, "json", "municipios")
        for element in parse_json_array(file["corpo"]) or []
        if element.get("id") is not None
    ]
    return list({row["codigo"]: row for row in rows}.values())


def population(data_dir: str) -> list[dict]:
    rows = [
        {
            "codigo": element["D1C"][:-1],
            "codigo_ibge": element["D1C"],
            "municipio": element.get("D1N", "").partition(" (")[0],
            "populacao": int(element["V"]),
            "ano": int(element["D3N"]) if element.get("D3N", "").isdigit() else None,
        }
        for file in _files(data_dir, "json", "populacao")
        for element in (parse_json_array(file["corpo"]) or [])[1:]
        if element["D1C"].startswith("35") and re.fullmatch("[0-9]+", element["V"])
    ]
    return list({row["codigo"]: row for row in rows}.values())


def parse_json_array(body: bytes | None) -> list | None:
    try:
        value = json.loads(gzip.decompress(body) if body[:2] == b"\x1f\x8b" else body)
    except (TypeError, ValueError, EOFError):
        return None
    return value if isinstance(value, list) else None


def build_raw_tables(data_dir: str) -> dict[str, list]:
    """Build the input tables from the landed files, using the latest file for refetched cells."""
    cells = admission_cells(data_dir)
    latest_file_ids = {
        (c["tipo"], c["codigo"], c["coluna"]): c["arquivo_id"] for c in cells
    }
    tables = {
        "ibge_municipios": territory(data_dir),
        "ibge_populacao": population(data_dir),
        "cnes_leitos": beds(data_dir),
        "cnes_paginas": read_input_rows(data_dir, "cnes_paginas"),
        "vocabulario": read_input_rows(data_dir, "vocabulario"),
    }
    for c in cells:
        if c["arquivo_id"] == latest_file_ids[c["tipo"], c["codigo"], c["coluna"]]:
            row = (c["codigo"], c["nome"], c["coluna"], c["valor"])
            tables.setdefault(f"sih_{c['tipo']}", []).append(row)
    return tables


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = centroids.copy()
        new_centroids[np.unique(labels)] = cluster_centroids(points, labels)
        shift = ((new_centroids - centroids) ** 2).sum()
        centroids = new_centroids
        if shift <= tolerance:
            break
    return centroids, iteration


def best_inertia(points: np.ndarray, k: int, num_runs: int) -> float:
    """Return the lowest inertia across independent k-means++ runs, each run to convergence."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        centroids, _ = run_lloyd(points, centroids, tolerance=0)
        inertias.append(
            inertia(points, pairwise_distances(points, centroids).argmin(axis=1))
        )
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the exact silhouette score of each point from all pairwise distances."""
    scores = []
    for label, distances in zip(labels, pairwise_distances(points, points)):
        num_peers = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_peers, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if num_peers and max(a, b) else 0.0)
    return np.array(scores)


def _matches_tag(token: str, tag: str) -> bool:
    return token.lower().startswith(tag)


def _files(data_dir: str, file_format: str, file_type: str | None = None) -> list[dict]:
    files = sorted(
        read_input_rows(data_dir, "arquivos_brutos"),
        key=lambda file: file["arquivo_id"],
    )
    return [
        f
        for f in files
        if f["formato"] == file_format and file_type in (None, f["tipo"])
    ]


def _parse_municipalities(file: dict, page_title: str) -> list[tuple]:
    municipalities = []
    for row_number, cells in parse_page_rows(file["corpo"]).items():
        if row_number and not re.search(f"(?i:^total|ignorado)|{page_title}", cells[0]):
            code, _, name = cells[0].partition(" ")
            has_code = name and re.fullmatch("[0-9]{2,11}", code)
            municipalities.append(
                (row_number, *((code, name) if has_code else ("", cells[0])), cells)
            )
    return municipalities


def _parse_number(text: str) -> float | None:
    normalized = text.translate({ord("."): None, ord(","): "."})
    return (
        float(Decimal(normalized))
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", normalized)
        else None
    )
