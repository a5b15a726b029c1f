"""Parse crosstab pages: Latin-1 HTML whose row and cell tags are rarely closed.

Pages are split on opening tags, so closing tags are not required. Page-level logic, such as header
detection, runs within the page's single DataFrame row, so parsing never shuffles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.numbers import parse_br_number, truncated_count
from wardlens.functions.text import html_to_text, split_code_name, with_common_entities
from wardlens.rules import TOTAL, UNKNOWN
from wardlens.sources.tables import SCHEMAS

CELL_SCHEMA = (
    "arquivo_id bigint, linha int, posicao int, tipo string, codigo string, nome string,"
    " coluna string, valor double"
)

# Page kinds. The cells of each admission kind populate the raw table `sih_<kind>`.
MONTHLY_KINDS = ("internacoes_mes", "valor_mes", "permanencia_mes")
ADMISSION_KINDS = (*MONTHLY_KINDS, "cid_capitulo", "uf_mes")
BED_KINDS = ("leitos_existentes", "leitos_sus")

# Substrings that identify the title row of each source's tables.
ADMISSION_PAGE_TITLE = "Morbidade Hospitalar"
BED_PAGE_TITLE = "CNES"

_TABLE_PATTERN = r"(?is)\A(?:.*?(?=<THEAD)|.*?(?=<TR))((?:[^<]++|<(?!/TABLE))*+)"
_ROW_TAG_PATTERN = r"(?i)<TR[^>]*+>"
_CELL_TAG_PATTERN = r"(?i)<(?:/TD><)?T[DH][^>]*+>"
_HEADER_CELL_PATTERN = r"(?i)<TH"
_FOOTER_PATTERN = r'(?i)class="rodape'


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse each HTML file's table into `cabecalho` (header cells) and `linhas` (rows of cells).

    The header is the first non-empty `<TH>` row, or null if there is none. Up to and including the
    header, empty cells are only layout and are dropped; after it they preserve column alignment.
    """
    table_html = F.regexp_extract(F.decode("corpo", "ISO-8859-1"), _TABLE_PATTERN, 1)
    tables = files.filter("formato = 'html'").select(
        "arquivo_id", "tipo", table_html.alias("markup")
    )
    rows = F.split(with_common_entities(F.col("markup")), _ROW_TAG_PATTERN)
    fragments = F.filter(rows, lambda row, i: (i > 0) & ~row.rlike(_FOOTER_PATTERN))
    pages = tables.select(
        "arquivo_id", "tipo", F.transform(fragments, _parse_row).alias("rows")
    )
    is_header = "row -> row.heading AND exists(row.cells, cell -> cell != '')"
    data_cells = """(row, i) -> CASE WHEN row.heading THEN array()
                                    WHEN header_at BETWEEN 1 AND i THEN row.cells
                                    ELSE array_remove(row.cells, '') END"""
    return pages.selectExpr(
        "*", f"int(array_position(transform(rows, {is_header}), true)) AS header_at"
    ).selectExpr(
        "arquivo_id",
        "tipo",
        "array_remove(get(rows, header_at - 1).cells, '') AS cabecalho",
        f"filter(transform(rows, {data_cells}), cells -> size(cells) > 0) AS linhas",
    )


def extract_page_cells(files: DataFrame) -> DataFrame:
    """Explode pages into one row per cell. `linha` is 0 for the header; `posicao` is 1-based."""
    rows = parse_pages(files).selectExpr(
        "arquivo_id", "posexplode(concat(array(cabecalho), linhas)) AS (linha, celulas)"
    )
    return rows.selectExpr("*", "posexplode(celulas) AS (place, texto)").selectExpr(
        "arquivo_id", "linha", "place + 1 AS posicao", "texto"
    )


def extract_data_rows(files: DataFrame, page_title: str) -> DataFrame:
    """Return the per-location data rows, with each label split into `codigo` and `nome`."""
    rows = parse_pages(files).selectExpr(
        "arquivo_id",
        "tipo",
        "cabecalho",
        "posexplode_outer(linhas) AS (linha, celulas)",
    )
    code, name = split_code_name(F.expr("celulas[0]"))
    return drop_summary_rows(rows, page_title).withColumns(
        {"linha": F.expr("linha + 1"), "codigo": code, "nome": name}
    )


def drop_summary_rows(rows: DataFrame, page_title: str) -> DataFrame:
    """Drop totals, the unknown-location row, the title row and rows without a value cell."""
    label = F.expr("get(celulas, 0)")
    upper_label = F.upper(label)
    is_summary = (
        upper_label.startswith(TOTAL)
        | upper_label.contains(UNKNOWN)
        | label.contains(page_title)
    )
    return rows.filter(F.expr("size(celulas) > 1") & ~is_summary)


def unpivot_admission_cells(
    files: DataFrame, kinds: tuple[str, ...] = ADMISSION_KINDS
) -> DataFrame:
    """Unpivot admission pages into one row per numeric cell, excluding the Total column."""
    rows = extract_data_rows(
        files.filter(F.col("tipo").isin(*kinds)), ADMISSION_PAGE_TITLE
    )
    cells = rows.selectExpr("*", "posexplode(celulas) AS (place, texto)").select(
        "arquivo_id",
        "linha",
        F.expr("place + 1 AS posicao"),
        "tipo",
        "codigo",
        "nome",
        F.expr("get(cabecalho, place) AS coluna"),
        parse_br_number(F.col("texto")).alias("valor"),
    )
    return cells.filter(
        "posicao > 1 AND lower(coluna) != 'total' AND valor IS NOT NULL"
    )


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Keep only the rows from the latest file for each (`tipo`, `codigo`, `coluna`)."""
    window = Window.partitionBy("tipo", "codigo", "coluna").orderBy(
        F.desc("arquivo_id")
    )
    # Spark also applies the rank limit before the shuffle, so often-fetched cells cause no skew.
    return (
        cells.withColumn("_age", F.rank().over(window)).filter("_age = 1").drop("_age")
    )


def is_out_of_range() -> Column:
    """Return whether a cell's value overflows its warehouse type and would be loaded as null."""
    value, out_of_range = F.col("valor"), F.lit(False)
    for kind in ADMISSION_KINDS:
        measure = StructType.fromDDL(SCHEMAS[f"sih_{kind}"])[-1]
        cast_value = (
            truncated_count(value)
            if measure.name == "internacoes"
            else value.try_cast(measure.dataType)
        )
        out_of_range |= (F.col("tipo") == kind) & cast_value.isNull()
    return out_of_range


def find_out_of_range_cells(cells: DataFrame) -> DataFrame:
    """Return the file, kind, location, column and value of each out-of-range cell."""
    return cells.filter(is_out_of_range()).select(
        "arquivo_id", "tipo", "codigo", "coluna", "valor"
    )


def build_raw_table(cells: DataFrame, kind: str) -> DataFrame:
    """Select the cells of one admission kind and conform them to its raw table schema."""
    _, name, category, measure = StructType.fromDDL(SCHEMAS[f"sih_{kind}"])
    return cells.filter(F.col("tipo") == kind).selectExpr(
        "codigo",
        f"nome AS {name.name}",
        f"coluna AS {category.name}",
        f"try_cast(valor AS {measure.dataType.simpleString()}) AS {measure.name}",
    )


def build_bed_table(files: DataFrame) -> DataFrame:
    """Merge the latest month's two bed crosstabs, taking the first name and last values by code."""
    pages = files.filter((F.col("formato") == "html") & F.col("tipo").isin(*BED_KINDS))
    latest_pages = pages.filter(
        F.col("competencia") == pages.agg(F.max("competencia")).scalar()
    )
    beds = truncated_count(parse_br_number(F.element_at("celulas", -1)))
    last_values = [
        F.expr(
            f"coalesce(max_by(beds, if(tipo = '{kind}', (arquivo_id, linha), NULL)), 0) {kind}"
        )
        for kind in BED_KINDS
    ]
    return (
        extract_data_rows(latest_pages, BED_PAGE_TITLE)
        .filter("codigo != ''")
        .withColumn("beds", beds)
        .groupBy("codigo")
        .agg(
            F.expr("min_by(nome, (tipo, arquivo_id, linha)) AS municipio"), *last_values
        )
    )


def _parse_row(markup: Column) -> Column:
    cells = F.transform(
        F.filter(F.split(markup, _CELL_TAG_PATTERN), lambda _, i: i > 0), html_to_text
    )
    return F.struct(
        markup.rlike(_HEADER_CELL_PATTERN).alias("heading"), cells.alias("cells")
    )
