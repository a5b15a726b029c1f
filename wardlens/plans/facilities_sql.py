"""DuckDB cross-check SQL for `facilities`."""

from wardlens.plans.star_schema_sql import PRIORITY_MUNICIPALITIES

HOSPITAL_DOCUMENTS = r"""
WITH listed AS (
    SELECT * EXCLUDE (corpo),
           json_extract(if(json_valid(corpo), corpo, NULL), '$.estabelecimentos[*]') AS documents
    FROM cnes_paginas WHERE tipo_unidade IN (5, 7, 20, 21, 73)
)
SELECT *, (document ->> 'codigo_cnes')::BIGINT AS codigo_cnes
FROM (
    SELECT * EXCLUDE (documents), generate_subscripts(documents, 1)::INT AS posicao,
           unnest(documents) AS document
    FROM listed
) WHERE regexp_full_match((document -> 'codigo_cnes')::VARCHAR, '-?\d+|"\d+"')"""

DEDUPLICATED_DOCUMENTS = f"""
SELECT *, count(*) OVER (PARTITION BY codigo_cnes) AS ocorrencias FROM ({HOSPITAL_DOCUMENTS})
QUALIFY row_number() OVER (
    PARTITION BY codigo_cnes ORDER BY codigo, tipo_unidade, deslocamento, pagina_id, posicao) = 1"""

FACILITY_EXTRACT = f"""
SELECT codigo_cnes, codigo, tipo_unidade, pagina_id, d.posicao,
       document ->> 'nome_fantasia' AS nome_fantasia
FROM ({HOSPITAL_DOCUMENTS}) AS d JOIN ({PRIORITY_MUNICIPALITIES}) AS p USING (codigo)
WHERE deslocamento < 400
QUALIFY row_number() OVER (
    PARTITION BY codigo_cnes
    ORDER BY p.posicao, tipo_unidade, deslocamento, pagina_id, d.posicao) = 1"""

FACILITY_FLATTEN = f"""
SELECT codigo_cnes,
    document ->> 'nome_fantasia' AS nome_fantasia,
    document ->> 'nome_razao_social' AS razao_social,
    try_cast(document ->> 'codigo_municipio' AS BIGINT)::VARCHAR AS codigo,
    try_cast(document ->> 'codigo_tipo_unidade' AS INT) AS codigo_tipo_unidade,
    document ->> 'descricao_turno_atendimento' AS turno_atendimento,
    document ->> 'descricao_esfera_administrativa' AS esfera_administrativa,
    try_cast(document ->> 'estabelecimento_possui_centro_cirurgico' AS INT) AS tem_centro_cirurgico,
    try_cast(document ->> 'estabelecimento_possui_centro_obstetrico' AS INT)
        AS tem_centro_obstetrico,
    try_cast(document ->> 'estabelecimento_possui_centro_neonatal' AS INT) AS tem_centro_neonatal,
    try_cast(document ->> 'estabelecimento_possui_atendimento_hospitalar' AS INT)
        AS tem_atend_hospitalar,
    try_cast(document ->> 'latitude_estabelecimento_decimo_grau' AS DOUBLE) AS latitude,
    try_cast(document ->> 'longitude_estabelecimento_decimo_grau' AS DOUBLE) AS longitude
FROM ({DEDUPLICATED_DOCUMENTS})"""
