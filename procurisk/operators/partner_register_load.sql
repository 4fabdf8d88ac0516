-- One row per partner element of every register document.
SELECT cnpj, json_extract_string(p, '$.cnpj_cpf_do_socio') AS documento_socio, json_extract_string(p, '$.nome_socio') AS nome_socio,
       json_extract(p, '$.identificador_de_socio')::INTEGER AS identificador_de_socio,
       json_extract_string(p, '$.qualificacao_socio') AS qualificacao_socio,
       try_strptime(json_extract_string(p, '$.data_entrada_sociedade'), '%Y-%m-%d')::DATE AS data_entrada_sociedade, recebido_em
FROM (SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, recebido_em, unnest(from_json(json_extract(dados, '$.qsa'), '["json"]')) AS p FROM empresa_documento)
