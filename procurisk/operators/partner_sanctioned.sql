-- Companies with a partner under a personal (type F) sanction: CPF digits 4-9 and exact name.
WITH partners AS (
    SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS doc, json_extract_string(p, '$.nome_socio') AS nome,
           json_extract_string(p, '$.data_entrada_sociedade') AS entrada
    FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
)
SELECT DISTINCT p.cnpj, p.doc AS cpf, s.base_origem, s.tipo_punicao, s.data_coleta, s.orgao_punicao
FROM partners p JOIN punicao s ON substring(p.doc, 4, 6) = substring(s.documento, 4, 6) AND p.nome = s.nome
WHERE s.tipo_documento = 'F'
