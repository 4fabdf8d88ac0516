-- Per (base of x, x, y): meetings of two suppliers in lots of 2 to 7 stored bids.
WITH q AS (
    SELECT p.id_lote, p.id_base, p.id_fornecedor, p.valor, p.proposta_ganhadora
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE l.num_propostas BETWEEN 2 AND 7 AND p.id_avoid = 0
      AND p.valor IS NOT NULL AND p.id_fornecedor IS NOT NULL
)
SELECT x.id_base,
       x.id_fornecedor AS id_fornecedor_x,
       y.id_fornecedor AS id_fornecedor_y,
       count(*)::BIGINT AS n_lotes_juntos,
       count(*) FILTER (WHERE x.proposta_ganhadora)::BIGINT AS n_x_ganhou,
       count(*) FILTER (WHERE y.proposta_ganhadora)::BIGINT AS n_y_ganhou,
       (count(*) FILTER (WHERE x.proposta_ganhadora))::DOUBLE / count(*) AS frequencia_vitorias_x,
       (count(*) FILTER (WHERE y.proposta_ganhadora))::DOUBLE / count(*) AS frequencia_vitorias_y,
       sum(CASE WHEN x.proposta_ganhadora THEN x.valor ELSE 0 END) / nullif(sum(x.valor), 0) AS significancia_vitorias_x,
       sum(CASE WHEN y.proposta_ganhadora THEN y.valor ELSE 0 END) / nullif(sum(y.valor), 0) AS significancia_vitorias_y,
       sum(x.valor) AS valor_total_propostas_x,
       sum(y.valor) AS valor_total_propostas_y
FROM q x JOIN q y ON x.id_lote = y.id_lote AND x.id_fornecedor <> y.id_fornecedor
GROUP BY x.id_base, x.id_fornecedor, y.id_fornecedor
