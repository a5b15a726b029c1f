"""DuckDB cross-check SQL for `admissions`."""

from wardlens.plans.arithmetic_sql import ratio_half_even
from wardlens.plans.star_schema_sql import build_indicators_sql

CURRENT_RECORDS = r"""
SELECT *, if(codigo NOT IN ('', 'TOTAL'), codigo, 'IGNORADO') AS place,
       CASE WHEN regexp_matches(arquivo, '\d{4}\.dbf$', 'i')
            THEN regexp_replace(arquivo, '.*(\d\d)(\d\d)\.dbf$', '20\1-\2', 'is') END AS month
FROM sih_aih QUALIFY row_number() OVER (PARTITION BY n_aih ORDER BY versao DESC) = 1"""

_LAST_TWELVE_MONTHS = f"""
SELECT * FROM ({CURRENT_RECORDS}) WHERE month IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY month DESC) <= 12"""

_MEASURES = f"""
    count(*) AS internacoes, coalesce(sum(valor_total), 0) AS valor_total,
    {ratio_half_even("coalesce(sum(dias_permanencia), 0)", "count(*)", 1)} AS media_permanencia"""

ADMISSIONS_UPSERT = f"""
SELECT n_aih, versao, coalesce(month, arquivo) AS periodo, codigo, capitulo_cid10, faixa_etaria,
       sexo, dias_permanencia, valor_total
FROM ({CURRENT_RECORDS})"""

TABULATE_MUNICIPALITY_MONTH = f"""
SELECT coalesce(place, 'TOTAL') AS codigo, coalesce(month, 'TOTAL') AS periodo, {_MEASURES}
FROM ({_LAST_TWELVE_MONTHS}) GROUP BY CUBE (place, month) HAVING count(*) > 0"""

_CHAPTER_COUNTS = ", ".join(
    f"count(*) FILTER (capitulo_cid10 = 'Cap {n:02d}') AS cap_{n:02d}"
    for n in range(1, 22)
)

TABULATE_MUNICIPALITY_CHAPTER = f"""
SELECT coalesce(place, 'TOTAL') AS codigo, {_CHAPTER_COUNTS},
       count(*) - count(*) FILTER (regexp_full_match(capitulo_cid10, 'Cap (0[1-9]|1[0-9]|2[01])'))
           AS outros,
       count(*) AS total
FROM ({_LAST_TWELVE_MONTHS}) GROUP BY ROLLUP (place) HAVING count(*) > 0"""

TABULATE_STATE_MONTH = f"""
SELECT coalesce(state, 'TOTAL') AS codigo_uf, coalesce(month, 'TOTAL') AS periodo,
       count(*) AS internacoes
FROM (SELECT if(codigo <> '', left(codigo, 2), 'IGNORADO') AS state, month FROM ({_LAST_TWELVE_MONTHS}))
GROUP BY CUBE (state, month) HAVING count(*) > 0"""

_LAST_SIX_MONTHS = f"""
SELECT * FROM ({CURRENT_RECORDS}) WHERE month IS NOT NULL
QUALIFY dense_rank() OVER (ORDER BY month DESC) <= 6"""


def _build_request_sql(
    number: int, rows: str, columns: str | None, measure: tuple, records_sql: str
) -> str:
    def build_label_sql(column: str | None) -> str:
        return (
            f"if({column} NOT IN ('', 'TOTAL'), {column}, 'IGNORADO')"
            if column
            else "'TOTAL'"
        )

    return f"""
SELECT DISTINCT {number} AS pedido, coalesce(linha, 'TOTAL') AS linha,
       coalesce(coluna, 'TOTAL') AS coluna, '{measure[0]}' AS medida,
       {measure[1]}::DOUBLE AS valor, NULL::VARCHAR AS erro
FROM (SELECT linha, coluna, {_MEASURES}
      FROM (SELECT *, {build_label_sql(rows)} AS linha, {build_label_sql(columns)} AS coluna FROM ({records_sql}))
      GROUP BY CUBE (linha, coluna) HAVING count(*) > 0)"""


_FEMALE_RECORDS = f"SELECT * FROM ({CURRENT_RECORDS}) WHERE sexo = 'F' AND month IN ('2024-11', '2024-12')"

TABULATE_REQUESTS = " UNION ALL ".join(
    [
        _build_request_sql(
            1,
            "codigo",
            "faixa_etaria",
            ("Valor_total", "valor_total"),
            _LAST_SIX_MONTHS,
        ),
        _build_request_sql(
            2,
            "capitulo_cid10",
            "month",
            ("Média_permanência", "media_permanencia"),
            _FEMALE_RECORDS,
        ),
        _build_request_sql(
            3, "sexo", None, ("Internações", "internacoes"), _LAST_SIX_MONTHS
        ),
        "SELECT 4, '', '', NULL, NULL, 'hospital'",
    ]
)

TABULATE_FILTERED = f"""
SELECT coalesce(band, 'TOTAL') AS faixa_etaria, {_MEASURES}
FROM (SELECT *, coalesce(nullif(faixa_etaria, ''), 'IGNORADO') AS band FROM ({CURRENT_RECORDS}))
WHERE month IN ('2025-04', '2025-05', '2025-06') AND capitulo_cid10 = 'Cap 10' AND sexo = 'F'
GROUP BY ROLLUP (band) HAVING count(*) > 0"""

INDICATORS_OVER_RECORDS = build_indicators_sql(f"""
    SELECT * REPLACE (media_permanencia::DECIMAL(12,2) AS media_permanencia)
    FROM ({TABULATE_MUNICIPALITY_MONTH})
    WHERE codigo NOT IN ('TOTAL', 'IGNORADO') AND periodo <> 'TOTAL'""")

INDICATORS_FROM_ADMISSIONS = f"""
SELECT codigo, leitos_sus, internacoes_12m, valor_total_12m, media_permanencia,
       variacao_trimestral_pct, internacoes_mil_hab, giro_leito_ano, ocupacao_estimada_pct,
       custo_medio_internacao, perfil_permanencia, alerta_capacidade
FROM ({INDICATORS_OVER_RECORDS})"""

_SEARCH_KEY = "regexp_replace(translate(lower({}), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[^a-z0-9]', '', 'g')"

LABEL_RESOLUTION = f"""
WITH labels AS (
    SELECT especialidade, {_SEARCH_KEY.format("especialidade")} AS chave_busca,
           count(*) AS registros
    FROM sih_aih WHERE especialidade IS NOT NULL GROUP BY ALL
), choices AS (
    SELECT *, {_SEARCH_KEY.format("rotulo")} AS whole FROM vocabulario WHERE lista = 'especialidade'
)
SELECT especialidade, chave_busca, rotulo,
       CASE WHEN rotulo IS NULL THEN 'sem_opcao' WHEN whole = chave_busca THEN 'exato'
            ELSE 'parcial' END AS situacao,
       registros
FROM labels LEFT JOIN choices ON chave_busca <> '' AND contains(whole, chave_busca)
QUALIFY row_number() OVER (PARTITION BY especialidade ORDER BY whole <> chave_busca, chave) = 1"""
