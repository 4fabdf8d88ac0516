-- Appending without deduplication keeps every bid row, repeats included.
SELECT id_proposta, id_base, id_lote, id_fornecedor, quantidade, unidade, valor_unitario, valor, data,
       proposta_ganhadora, id_avoid
FROM proposta
