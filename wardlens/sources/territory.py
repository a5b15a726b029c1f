"""Parse landed territory and population responses (JSON arrays, plain or gzip-compressed)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.payloads import body_text, json_elements
from wardlens.functions.text import strip_check_digit
from wardlens.operators.ranking import last_per_key
from wardlens.rules import STATE_CODE

TERRITORY_KIND = "municipios"
POPULATION_KIND = "populacao"

TERRITORY_ELEMENT_SCHEMA = """
    id string, nome string,
    microrregiao struct<mesorregiao: struct<nome: string>>,
    `regiao-imediata` struct<nome: string, `regiao-intermediaria`: struct<nome: string>>
"""
# Fields: municipality code, name, population and year.
POPULATION_ELEMENT_SCHEMA = "D1C string, D1N string, V string, D3N string"


def json_arrays(files: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per JSON file with its elements (`elementos`) or failure reason (`motivo`).

    Elements are kept as JSON strings so that one type mismatch cannot invalidate the whole file.
    """
    decoded_df = files.filter(
        (F.col("formato") == "json") & F.col("tipo").isin(*kinds)
    ).withColumn("texto", body_text(F.col("corpo")))
    parsed_df = decoded_df.withColumn("elementos", json_elements(F.col("texto")))
    return parsed_df.selectExpr(
        "arquivo_id",
        "tipo",
        "elementos",
        """CASE WHEN corpo IS NULL THEN 'sem_corpo'
                WHEN texto IS NULL THEN 'bytes_invalidos'
                WHEN elementos IS NULL THEN 'json_invalido' END AS motivo""",
    )


def find_unreadable_files(arrays: DataFrame) -> DataFrame:
    """Return the files that `json_arrays` could not parse and that must be fetched again."""
    return arrays.filter("motivo IS NOT NULL").select("arquivo_id", "tipo", "motivo")


def territory_table(arrays: DataFrame) -> DataFrame:
    """Return one row per municipality with both codes and three region levels ('' if missing)."""
    territory_df = _parse_array_elements(arrays, TERRITORY_ELEMENT_SCHEMA).filter(
        "id IS NOT NULL"
    )
    return _get_latest_per_code(
        territory_df,
        "id",
        "nome AS municipio",
        "coalesce(`regiao-imediata`.nome, '') AS regiao_imediata",
        "coalesce(`regiao-imediata`.`regiao-intermediaria`.nome, '') AS regiao_intermediaria",
        "coalesce(microrregiao.mesorregiao.nome, '') AS mesorregiao",
    )


def build_population_table(arrays: DataFrame, state: str = STATE_CODE) -> DataFrame:
    """Return the latest population record for each municipality in `state`.

    Values that overflow bigint become null; see `find_out_of_range_populations`.
    """
    return _get_latest_per_code(
        _extract_population_rows(arrays, state),
        "D1C",
        "coalesce(substring_index(D1N, ' (', 1), '') AS municipio",
        "try_cast(V AS bigint) AS populacao",
        "try_cast(D3N AS int) AS ano",
    )


def find_out_of_range_populations(
    arrays: DataFrame, state: str = STATE_CODE
) -> DataFrame:
    """Return values that overflow `populacao`, with the same schema as `find_out_of_range_cells`."""
    return (
        _extract_population_rows(arrays, state)
        .filter("try_cast(V AS bigint) IS NULL")
        .withColumn("codigo", strip_check_digit(F.col("D1C")))
        .selectExpr(
            "arquivo_id",
            f"'{POPULATION_KIND}' AS tipo",
            "codigo",
            "D3N AS coluna",
            "double(V) AS valor",
        )
    )


def _extract_population_rows(arrays: DataFrame, state: str) -> DataFrame:
    """Return the state's rows with a numeric value, skipping each file's header (first element)."""
    return _parse_array_elements(arrays, POPULATION_ELEMENT_SCHEMA).filter(
        (F.col("place") > 0)
        & F.col("D1C").startswith(state)
        & F.col("V").rlike(r"\A[0-9]+\z")
    )


def _parse_array_elements(arrays: DataFrame, schema: str) -> DataFrame:
    exploded_df = arrays.selectExpr(
        "arquivo_id", "posexplode_outer(elementos) AS (place, element)"
    )
    # Wrap from_json in a generator so each element is parsed once, regardless of later filters.
    return exploded_df.select(
        "arquivo_id", "place", F.inline(F.array(F.from_json("element", schema)))
    )


def _get_latest_per_code(
    df: DataFrame, ibge_code_col: str, *select_exprs: str
) -> DataFrame:
    keyed_df = df.withColumn(
        "codigo", strip_check_digit(F.col(ibge_code_col))
    ).selectExpr(
        "codigo",
        f"{ibge_code_col} AS codigo_ibge",
        *select_exprs,
        "arquivo_id",
        "place",
    )
    return last_per_key(keyed_df, ["codigo"], "arquivo_id", "place").drop(
        "arquivo_id", "place"
    )
