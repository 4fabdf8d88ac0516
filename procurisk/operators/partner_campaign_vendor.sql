-- Companies whose partner was paid by a campaign, by the full partner ID.
WITH partners AS (
    SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS doc, json_extract_string(p, '$.nome_socio') AS nome,
           json_extract_string(p, '$.data_entrada_sociedade') AS entrada
    FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
), names AS (
    SELECT cpf, max(nome) AS nome FROM candidatura WHERE cpf IS NOT NULL GROUP BY cpf
)
SELECT DISTINCT p.cnpj, e.documento_fornecedor AS cpf, e.valor_despesa, e.cpf_candidato, n.nome AS nome_candidato,
       e.ano, e.partido, e.cargo, e.municipio, e.uf, e.eleito
FROM partners p JOIN despesa_campanha e ON e.documento_fornecedor = p.doc
JOIN names n ON n.cpf = e.cpf_candidato
