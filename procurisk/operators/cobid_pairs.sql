-- Ordered pairs of valid bid rows by different suppliers in lots of 2 to 7 stored bids.
WITH q AS (
    SELECT p.id_lote, p.id_base, p.id_fornecedor, p.valor, p.proposta_ganhadora
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE l.num_propostas BETWEEN 2 AND 7 AND p.id_avoid = 0 AND p.valor IS NOT NULL
)
SELECT x.id_base, x.id_lote, x.id_fornecedor AS id_fornecedor_x, y.id_fornecedor AS id_fornecedor_y,
       x.valor AS valor_x, y.valor AS valor_y, x.proposta_ganhadora AS ganhou_x, y.proposta_ganhadora AS ganhou_y
FROM q x JOIN q y ON x.id_lote = y.id_lote AND x.id_fornecedor <> y.id_fornecedor
