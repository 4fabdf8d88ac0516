-- Bidding profile per (base, supplier) over valid bids joined to their lot.
SELECT p.id_base, p.id_fornecedor,
       count(DISTINCT p.id_proposta)::BIGINT AS n_propostas,
       count(DISTINCT l.id_licitacao)::BIGINT AS n_licitacoes,
       coalesce(sum(p.valor), 0) AS valor_total_propostas,
       count(*) FILTER (WHERE p.proposta_ganhadora)::BIGINT AS n_propostas_ganhadoras,
       count(*) FILTER (WHERE NOT p.proposta_ganhadora)::BIGINT AS n_propostas_perdedoras,
       coalesce(sum(p.valor) FILTER (WHERE p.proposta_ganhadora), 0) AS valor_total_propostas_ganhadoras,
       avg(l.num_propostas) AS n_medio_licitantes,
       coalesce(round((count(*) FILTER (WHERE p.proposta_ganhadora))::DECIMAL(20,0)
             / nullif(count(*) FILTER (WHERE p.proposta_ganhadora IS NOT NULL), 0), 3)::DOUBLE, 0) AS taxa_vitorias,
       min(p.data) AS data_primeira_proposta, max(p.data) AS data_ultima_proposta,
       count(*) FILTER (WHERE l.num_propostas = 1)::BIGINT AS n_propostas_um_licitante,
       coalesce(sum(p.valor) FILTER (WHERE l.num_propostas = 1), 0) AS valor_total_propostas_um_licitante,
       count(*) FILTER (WHERE l.num_propostas = 1 AND p.proposta_ganhadora)::BIGINT AS n_propostas_ganhadoras_um_licitante,
       coalesce(sum(p.valor) FILTER (WHERE l.num_propostas = 1 AND p.proposta_ganhadora), 0) AS valor_total_propostas_ganhadoras_um_licitante
FROM proposta p JOIN lote l ON p.id_lote = l.id_lote AND p.id_base = l.id_base
WHERE p.id_avoid = 0
GROUP BY p.id_base, p.id_fornecedor
