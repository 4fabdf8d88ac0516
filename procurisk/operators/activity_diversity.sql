-- Distinct activity codes, divisions, groups and classes per supplier company.
WITH codes AS (
    SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, json_extract(dados, '$.cnae_fiscal')::BIGINT AS code, true AS principal FROM empresa_documento
    UNION ALL
    SELECT cnpj, json_extract(s, '$.codigo')::BIGINT, false FROM (
        SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.cnaes_secundarios'), '["json"]')) AS s FROM empresa_documento)
), acts AS (
    SELECT cnpj, lpad(code::VARCHAR, 7, '0') AS cnae, bool_or(principal) AS principal FROM codes WHERE code IS NOT NULL GROUP BY 1, 2
)
SELECT cnpj, count(DISTINCT cnae)::BIGINT AS n_cnaes, count(DISTINCT substring(cnae, 1, 2))::BIGINT AS n_cnaes_divisoes,
       count(DISTINCT substring(cnae, 1, 3))::BIGINT AS n_cnaes_grupos, count(DISTINCT substring(cnae, 1, 5))::BIGINT AS n_cnaes_classes
FROM acts WHERE cnpj IN (SELECT documento FROM fornecedor WHERE documento IS NOT NULL) GROUP BY cnpj
