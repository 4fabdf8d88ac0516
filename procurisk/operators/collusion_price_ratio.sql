-- Pairs whose small-lot bids keep one ratio rounded to 0.1 across systems, with one side winning most shared lots.
WITH q AS (
    SELECT p.*, l.id_licitacao FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE l.num_propostas BETWEEN 2 AND 7 AND id_avoid = 0 AND valor IS NOT NULL AND id_fornecedor IS NOT NULL
), pr AS (
    SELECT x.id_base, x.id_licitacao, x.id_lote, x.id_fornecedor AS fx, y.id_fornecedor AS fy,
           round((x.valor / nullif(y.valor, 0))::DECIMAL(38,10), 1)::DOUBLE AS r,
           max(x.valor) FILTER (WHERE x.proposta_ganhadora) AS vx, max(y.valor) FILTER (WHERE y.proposta_ganhadora) AS vy
    FROM q x JOIN q y ON x.id_lote = y.id_lote AND x.id_fornecedor <> y.id_fornecedor GROUP BY ALL
), common AS (
    SELECT fx, fy, count(DISTINCT id_licitacao) AS nt, count(DISTINCT id_lote) AS nl FROM pr GROUP BY ALL
), g AS (
    SELECT fx, fy, r, count(DISTINCT id_base) AS n_bases, count(DISTINCT id_licitacao) AS st, count(DISTINCT id_lote) AS sl,
           count(DISTINCT id_lote) FILTER (WHERE vx IS NOT NULL) AS nx, count(DISTINCT id_lote) FILTER (WHERE vy IS NOT NULL) AS ny,
           coalesce(sum(vx), 0) AS wx, coalesce(sum(vy), 0) AS wy
    FROM pr WHERE r <> 1.0 GROUP BY fx, fy, r HAVING count(DISTINCT id_licitacao) >= 2 AND count(DISTINCT id_lote) >= 2
), j AS (
    SELECT *, (floor((200 * nx + nl) / (2 * nl)) / 100)::DOUBLE AS px, (floor((200 * ny + nl) / (2 * nl)) / 100)::DOUBLE AS py
    FROM g JOIN common USING (fx, fy)
)
SELECT a.documento AS cnpj_empresa_x, a.nome AS nome_empresa_x, b.documento AS cnpj_empresa_y, b.nome AS nome_empresa_y,
       r AS proporcao_valor_xy, n_bases, nt AS n_licitacoes_comum, nl AS n_lotes_comum, st AS n_licitacoes_mesma_simetria,
       sl AS n_lotes_mesma_simetria, nx AS n_lotes_x_ganhou_simetria, ny AS n_lotes_y_ganhou_simetria,
       px AS percentual_n_lotes_x_ganhou, py AS percentual_n_lotes_y_ganhou,
       wx AS valor_total_x_ganhou_simetria, wy AS valor_total_y_ganhou_simetria
FROM j JOIN fornecedor a ON j.fx = a.id_fornecedor JOIN fornecedor b ON j.fy = b.id_fornecedor
WHERE (px > 0.6 OR py > 0.6) AND (wx >= 100000 OR wy >= 100000)
