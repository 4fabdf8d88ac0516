-- The latest received document of each company (ties to the greatest document text).
WITH r AS (
    SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, dados, recebido_em,
           row_number() OVER (PARTITION BY CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END ORDER BY recebido_em DESC, dados DESC) AS k,
           count(*) OVER (PARTITION BY CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END) AS n
    FROM empresa_documento
)
SELECT cnpj, json_extract_string(dados, '$.razao_social') AS razao_social, json_extract_string(dados, '$.uf') AS uf,
       json_extract_string(dados, '$.ddd_telefone_1') AS ddd_telefone_1, json_extract(dados, '$.capital_social')::DOUBLE AS capital_social,
       try_strptime(json_extract_string(dados, '$.data_inicio_atividade'), '%Y-%m-%d')::DATE AS data_inicio_atividade,
       coalesce(json_array_length(dados, '$.qsa'), 0)::INTEGER AS n_socios, n::BIGINT AS n_documentos, recebido_em
FROM r WHERE k = 1
