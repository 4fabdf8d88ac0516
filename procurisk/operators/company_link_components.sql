-- Companies linked by a shared person partner (same ID and name) or a shared non-empty phone; components by closure.
WITH RECURSIVE docs AS (
    SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, dados FROM empresa_documento
), attrs AS (
    SELECT DISTINCT cnpj, 's|' || json_extract_string(p, '$.cnpj_cpf_do_socio') || '|' || json_extract_string(p, '$.nome_socio') AS a
    FROM (SELECT cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM docs)
    WHERE json_extract(p, '$.identificador_de_socio')::INT = 2
      AND json_extract_string(p, '$.cnpj_cpf_do_socio') IS NOT NULL AND json_extract_string(p, '$.nome_socio') IS NOT NULL
    UNION
    SELECT DISTINCT cnpj, 't|' || json_extract_string(dados, '$.ddd_telefone_1')
    FROM docs WHERE json_extract_string(dados, '$.ddd_telefone_1') IS NOT NULL AND json_extract_string(dados, '$.ddd_telefone_1') <> ''
), links AS (
    SELECT DISTINCT x.cnpj AS a, y.cnpj AS b FROM attrs x JOIN attrs y ON x.a = y.a AND x.cnpj <> y.cnpj
), reach(cnpj, r) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT reach.cnpj, links.b FROM reach JOIN links ON links.a = reach.r
), comp AS (
    SELECT cnpj, min(r) AS componente FROM reach GROUP BY cnpj
)
SELECT cnpj, componente, count(*) OVER (PARTITION BY componente) AS tamanho FROM comp
