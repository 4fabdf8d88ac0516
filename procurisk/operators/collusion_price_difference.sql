-- Pairs whose small-lot bids keep the same whole-number difference (decimal, half away from zero).
WITH q AS (
    SELECT p.id_lote, l.id_licitacao, p.id_base, p.id_fornecedor, p.valor, p.proposta_ganhadora
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE l.num_propostas BETWEEN 2 AND 7 AND p.id_avoid = 0 AND p.valor IS NOT NULL AND p.id_fornecedor IS NOT NULL
), pr AS (
    SELECT x.id_base, x.id_lote, x.id_licitacao, x.id_fornecedor AS fx, y.id_fornecedor AS fy, x.valor AS vx, y.valor AS vy,
           x.proposta_ganhadora AS gx, y.proposta_ganhadora AS gy,
           round(x.valor::DECIMAL(38,10) - y.valor::DECIMAL(38,10), 0)::DOUBLE AS d
    FROM q x JOIN q y ON x.id_lote = y.id_lote AND x.id_fornecedor <> y.id_fornecedor
), g AS (
    SELECT id_base, fx, fy, d, count(DISTINCT id_licitacao) AS nt, count(DISTINCT id_lote) AS nl,
           count(*) FILTER (WHERE gx) AS nx, count(*) FILTER (WHERE gy) AS ny,
           coalesce(sum(vx) FILTER (WHERE gx), 0) AS wx, coalesce(sum(vy) FILTER (WHERE gy), 0) AS wy
    FROM pr GROUP BY ALL
)
SELECT g.id_base, a.documento AS cnpj_empresa_x, a.nome AS nome_empresa_x, b.documento AS cnpj_empresa_y, b.nome AS nome_empresa_y,
       d AS diferenca_valor_xy, nt::BIGINT AS n_licitacoes_mesma_simetria, nl::BIGINT AS n_lotes_mesma_simetria,
       nx::BIGINT AS n_lotes_x_ganhou_simetria, ny::BIGINT AS n_lotes_y_ganhou_simetria,
       wx AS valor_total_x_ganhou_simetria, wy AS valor_total_y_ganhou_simetria
FROM g JOIN fornecedor a ON g.fx = a.id_fornecedor JOIN fornecedor b ON g.fy = b.id_fornecedor
WHERE nt >= 1 AND nl >= 2 AND (wx >= 100000 OR wy >= 100000)
