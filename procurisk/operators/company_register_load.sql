-- One typed company row per register document.
SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, json_extract_string(dados, '$.razao_social') AS razao_social, json_extract_string(dados, '$.uf') AS uf,
       json_extract_string(dados, '$.ddd_telefone_1') AS ddd_telefone_1, json_extract(dados, '$.cnae_fiscal')::BIGINT::VARCHAR AS cnae_fiscal,
       json_extract(dados, '$.capital_social')::DOUBLE AS capital_social,
       try_strptime(json_extract_string(dados, '$.data_inicio_atividade'), '%Y-%m-%d')::DATE AS data_inicio_atividade,
       coalesce(json_array_length(dados, '$.cnaes_secundarios'), 0)::INTEGER AS n_cnaes_secundarios,
       coalesce(json_array_length(dados, '$.qsa'), 0)::INTEGER AS n_socios, recebido_em
FROM empresa_documento
