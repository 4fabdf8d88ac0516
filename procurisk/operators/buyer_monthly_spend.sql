-- Monthly valid contract count, value and distinct suppliers per buyer.
SELECT id_base, id_entidade, date_trunc('month', data)::DATE AS mes, count(*)::BIGINT AS n_contratos,
       coalesce(sum(valor), 0) AS valor_total, count(DISTINCT id_fornecedor)::BIGINT AS n_fornecedores
FROM contrato WHERE id_avoid = 0 AND data IS NOT NULL GROUP BY ALL
