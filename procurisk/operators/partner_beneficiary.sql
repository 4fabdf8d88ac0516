-- Partners with an 11-character ID who receive welfare, with their programmes listed with repeats.
WITH partners AS (
    SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS doc, json_extract_string(p, '$.nome_socio') AS nome,
           json_extract_string(p, '$.data_entrada_sociedade') AS entrada
    FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
), pp AS (
    SELECT DISTINCT cnpj, doc, nome, entrada FROM partners WHERE length(doc) = 11
)
SELECT p.cnpj, p.doc AS cpf_socio_beneficiario, b.nis_beneficiario AS nis_socio_beneficiario,
       p.entrada AS data_entrada_sociedade, NULL::VARCHAR AS data_saida_sociedade, p.nome AS nome_socio,
       string_agg(b.id_tipo_beneficio, '; ' ORDER BY b.id_tipo_beneficio) AS beneficio_social,
       count(*) FILTER (WHERE b.id_tipo_beneficio = 'bpc')::BIGINT AS socio_beneficiario_bpc,
       count(*) FILTER (WHERE b.id_tipo_beneficio = 'bolsa_familia')::BIGINT AS socio_beneficiario_bolsa_familia,
       count(*) FILTER (WHERE b.id_tipo_beneficio = 'garantia_safra')::BIGINT AS socio_beneficiario_garantia_safra,
       count(*) FILTER (WHERE b.id_tipo_beneficio = 'peti')::BIGINT AS socio_beneficiario_peti,
       count(*) FILTER (WHERE b.id_tipo_beneficio = 'seguro_defeso')::BIGINT AS socio_beneficiario_seguro_defeso
FROM pp p JOIN beneficios_sociais b
  ON substring(b.cpf_beneficiario_anonimizado, 4, 6) = substring(p.doc, 4, 6) AND b.nome_beneficiario = p.nome
GROUP BY p.cnpj, p.doc, p.nome, b.nis_beneficiario, p.entrada
