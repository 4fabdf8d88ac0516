-- Loading day by day with inserts of unseen ids keeps every bid row: copies share their day.
SELECT id_proposta, id_base, id_lote, id_fornecedor, quantidade, unidade, valor_unitario, valor, data,
       proposta_ganhadora, id_avoid
FROM proposta
