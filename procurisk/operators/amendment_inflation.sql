-- Buyer-supplier pairs whose valid amendments exceed 1.5 times their valid contracts.
WITH ct AS (
    SELECT id_base, id_entidade, id_fornecedor, sum(valor) AS vc, count(*) AS nc
    FROM contrato WHERE id_avoid = 0 AND valor IS NOT NULL AND valor <> 0 GROUP BY ALL
), ck AS (SELECT DISTINCT id_contrato, id_base, id_entidade, id_fornecedor FROM contrato),
amd AS (
    SELECT ck.id_base, ck.id_entidade, ck.id_fornecedor, sum(a.valor) AS va, count(*) AS na
    FROM aditivo a JOIN ck ON a.id_contrato = ck.id_contrato AND a.id_base = ck.id_base
    WHERE a.id_avoid = 0 AND a.valor IS NOT NULL AND a.valor <> 0 GROUP BY ALL
)
SELECT ct.id_base, ct.id_entidade, e.nome AS nome_entidade, f.documento AS cnpj,
       amd.va / nullif(ct.vc, 0) AS significancia_aditivos, amd.na::BIGINT AS n_aditivos,
       amd.va AS valor_total_aditivos, ct.vc AS valor_total_contratos
FROM ct JOIN amd USING (id_base, id_entidade, id_fornecedor)
JOIN fornecedor f ON f.id_fornecedor = ct.id_fornecedor
JOIN entidade e ON e.id_entidade = ct.id_entidade AND e.id_base = ct.id_base
WHERE amd.va / nullif(ct.vc, 0) > 1.5
