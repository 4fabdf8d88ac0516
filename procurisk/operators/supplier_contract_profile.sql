-- Valid contracts and valid amendments per (base, supplier), with their ratio.
WITH c AS (
    SELECT id_base, id_fornecedor, count(DISTINCT id_contrato) AS n, sum(valor) AS v, min(data) AS d0, max(data) AS d1
    FROM contrato WHERE id_avoid = 0 GROUP BY ALL
), a AS (
    SELECT k.id_base, k.id_fornecedor, count(DISTINCT a.id_aditivo) AS n, sum(a.valor) AS v
    FROM aditivo a JOIN contrato k ON a.id_contrato = k.id_contrato AND a.id_base = k.id_base
    WHERE a.id_avoid = 0 AND a.valor IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.id_base, a.id_base) AS id_base, coalesce(c.id_fornecedor, a.id_fornecedor) AS id_fornecedor,
       coalesce(c.n, 0)::BIGINT AS n_contratos, coalesce(c.v, 0) AS valor_total_contratos,
       c.d0 AS data_primeiro_contrato, c.d1 AS data_ultimo_contrato,
       coalesce(a.n, 0)::BIGINT AS n_aditivos, coalesce(a.v, 0) AS valor_total_aditivos,
       CASE WHEN coalesce(c.v, 0) = 0 THEN 0 ELSE coalesce(a.v, 0) / c.v END AS majoracao_contratual_via_aditivos
FROM c FULL JOIN a ON c.id_base = a.id_base AND c.id_fornecedor = a.id_fornecedor
