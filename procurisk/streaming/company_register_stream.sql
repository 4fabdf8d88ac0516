-- One company row per register document, CNPJ padded to 14.
SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj,
       json_extract_string(dados, '$.razao_social') AS razao_social, json_extract_string(dados, '$.uf') AS uf,
       json_extract(dados, '$.capital_social')::DOUBLE AS capital_social, recebido_em
FROM empresa_documento
