-- Companies whose partner (11-character ID) donated to a campaign; equal donations collapse.
WITH partners AS (
    SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS doc, json_extract_string(p, '$.nome_socio') AS nome,
           json_extract_string(p, '$.data_entrada_sociedade') AS entrada
    FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
)
SELECT DISTINCT p.cnpj, p.doc AS cpf, d.valor_doacao AS valor_doado, d.cpf_candidato, d.nome_candidato,
       d.ano, d.partido, d.cargo, d.municipio, d.uf, d.eleito
FROM partners p JOIN doacao_campanha d ON substring(d.documento_doador, 4, 6) = substring(p.doc, 4, 6) AND d.nome_doador = p.nome
WHERE length(p.doc) = 11
