-- Totals of valid bids per (base, supplier) over the whole table; a null supplier is its own group.
SELECT id_base, id_fornecedor, count(*)::BIGINT AS n_propostas, coalesce(sum(valor), 0)::DOUBLE AS valor_total,
       count(*) FILTER (WHERE proposta_ganhadora)::BIGINT AS n_ganhadoras, max(data) AS data_ultima
FROM proposta WHERE id_avoid = 0 GROUP BY id_base, id_fornecedor
