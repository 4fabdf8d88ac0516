-- Days from a supplier's founding to its first valid bid and first valid contract.
WITH k AS (
    SELECT id_base, id_fornecedor FROM contrato WHERE id_fornecedor IS NOT NULL
    UNION SELECT id_base, id_fornecedor FROM proposta WHERE id_fornecedor IS NOT NULL
), b AS (SELECT id_base, id_fornecedor, min(data) AS d FROM proposta WHERE id_avoid = 0 GROUP BY ALL),
c AS (SELECT id_base, id_fornecedor, min(data) AS d FROM contrato WHERE id_avoid = 0 GROUP BY ALL),
fd AS (
    SELECT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, min(try_strptime(json_extract_string(dados, '$.data_inicio_atividade'), '%Y-%m-%d')::DATE) AS d
    FROM empresa_documento GROUP BY 1
)
SELECT k.id_base, k.id_fornecedor, f.documento AS cnpj, b.d AS data_primeira_proposta, c.d AS data_primeiro_contrato,
       fd.d AS data_constituicao, (b.d - fd.d)::INTEGER AS dias_ate_proposta, (c.d - fd.d)::INTEGER AS dias_ate_contrato
FROM k JOIN fornecedor f ON f.id_fornecedor = k.id_fornecedor
LEFT JOIN b ON b.id_base = k.id_base AND b.id_fornecedor = k.id_fornecedor
LEFT JOIN c ON c.id_base = k.id_base AND c.id_fornecedor = k.id_fornecedor
LEFT JOIN fd ON fd.cnpj = f.documento
