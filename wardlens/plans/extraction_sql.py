"""DuckDB cross-check SQL for `extraction`. Does not cover HTML entity or gzip decoding."""

CSV_BULK_LOAD = r"""
WITH files AS (
    SELECT arquivo_id, regexp_split_to_array(decode(corpo), '\r?\n') AS lines
    FROM arquivos_brutos WHERE formato = 'csv' AND tipo = 'fato_mensal'
), numbered AS (
    SELECT arquivo_id, generate_subscripts(lines, 1)::INT AS linha, unnest(lines) AS line FROM files
), split AS (
    SELECT arquivo_id, linha,
           [trim(trim(trim(field), '"'))
            FOR field IN regexp_extract_all(line || ',', '( *"[^"]*" *|[^,]*),', 1)] AS fields
    FROM numbered WHERE line <> ''
), named AS (
    SELECT arquivo_id, line.linha, len(line.fields) > len(header.fields) AS overlong,
           nullif(line.fields[list_position(header.fields, 'codigo')], '') AS code,
           nullif(line.fields[list_position(header.fields, 'periodo')], '') AS month,
           nullif(line.fields[list_position(header.fields, 'internacoes')], '') AS admissions,
           nullif(line.fields[list_position(header.fields, 'valor_total')], '') AS amount,
           nullif(line.fields[list_position(header.fields, 'media_permanencia')], '') AS stay
    FROM split AS line JOIN split AS header USING (arquivo_id)
    WHERE header.linha = 1 AND line.linha > 1
), checked AS (
    SELECT *, CASE
        WHEN overlong THEN 'campos'
        WHEN code IS NULL OR NOT regexp_full_match(coalesce(month, ''), '\d{4}-\d\d') THEN 'chave'
        WHEN NOT regexp_full_match(admissions, '[+-]?0*\d{1,10}(\.0+)?')
          OR NOT regexp_full_match(amount, '[+-]?0*\d{1,14}(\.\d{1,2}0*)?')
          OR NOT regexp_full_match(stay, '[+-]?0*\d{1,6}(\.\d{1,2}0*)?') THEN 'numero'
    END AS motivo
    FROM named
)
SELECT arquivo_id, linha,
       if(motivo IS NULL, code, NULL) AS codigo,
       if(motivo IS NULL, month, NULL) AS periodo,
       if(motivo IS NULL, admissions, NULL)::DECIMAL(10,0)::BIGINT AS internacoes,
       if(motivo IS NULL, amount, NULL)::DECIMAL(16,2) AS valor_total,
       if(motivo IS NULL, stay, NULL)::DECIMAL(8,2) AS media_permanencia,
       motivo
FROM checked
"""
