-- Lots bid and won, value won and win rate per (base, supplier, lot year).
SELECT p.id_base, p.id_fornecedor, year(l.data)::INTEGER AS ano, count(DISTINCT p.id_lote)::BIGINT AS n_lotes,
       count(DISTINCT CASE WHEN p.proposta_ganhadora THEN p.id_lote END)::BIGINT AS n_lotes_ganhos,
       coalesce(sum(p.valor) FILTER (WHERE p.proposta_ganhadora), 0) AS valor_ganho,
       count(DISTINCT CASE WHEN p.proposta_ganhadora THEN p.id_lote END)::DOUBLE / count(DISTINCT p.id_lote) AS taxa
FROM proposta p JOIN lote l ON p.id_lote = l.id_lote AND p.id_base = l.id_base
WHERE p.id_avoid = 0 AND p.id_fornecedor IS NOT NULL AND l.data IS NOT NULL
GROUP BY ALL
