-- Companies with a partner who ran for office: CPF digits 4-9 and exact name.
WITH partners AS (
    SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS doc, json_extract_string(p, '$.nome_socio') AS nome,
           json_extract_string(p, '$.data_entrada_sociedade') AS entrada
    FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
)
SELECT DISTINCT p.cnpj, c.cpf, c.ano, c.partido, c.cargo, c.municipio, c.uf, c.eleito
FROM partners p JOIN candidatura c ON substring(p.doc, 4, 6) = substring(c.cpf, 4, 6) AND p.nome = c.nome
