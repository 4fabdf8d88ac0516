-- Distinct rival suppliers met in any lot, invalid bids included.
SELECT p1.id_base, p1.id_fornecedor, count(DISTINCT p2.id_fornecedor)::BIGINT AS n_licitantes_contra
FROM proposta p1 JOIN proposta p2 ON p1.id_lote = p2.id_lote AND p1.id_fornecedor <> p2.id_fornecedor
GROUP BY p1.id_base, p1.id_fornecedor
