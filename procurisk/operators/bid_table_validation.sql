-- Bid rows that break a rule, labelled with the first broken rule.
SELECT p.id_proposta, p.id_lote,
       CASE WHEN p.id_fornecedor IS NULL OR f.id_fornecedor IS NULL THEN 'fornecedor_desconhecido'
            WHEN l.id_lote IS NULL THEN 'lote_desconhecido'
            WHEN p.id_base <> l.id_base THEN 'base_divergente'
            WHEN p.valor IS NULL OR p.valor <= 0 THEN 'valor_invalido'
            WHEN p.proposta_ganhadora IS NULL THEN 'ganhadora_nula' END AS motivo
FROM proposta p LEFT JOIN fornecedor f ON f.id_fornecedor = p.id_fornecedor LEFT JOIN lote l ON l.id_lote = p.id_lote
WHERE p.id_fornecedor IS NULL OR f.id_fornecedor IS NULL OR l.id_lote IS NULL OR p.id_base <> l.id_base
   OR p.valor IS NULL OR p.valor <= 0 OR p.proposta_ganhadora IS NULL
