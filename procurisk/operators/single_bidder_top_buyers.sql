-- The 20 buyers (20 or more lots) with the highest share of single-bid lots.
WITH g AS (
    SELECT id_base, id_entidade, count(*) AS n_lotes, count(*) FILTER (WHERE num_propostas = 1) AS n_um
    FROM lote WHERE num_propostas IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
)
SELECT (row_number() OVER (ORDER BY n_um::DOUBLE / n_lotes DESC, n_lotes DESC, id_base, id_entidade))::INTEGER AS posicao,
       id_base, id_entidade, n_lotes::BIGINT AS n_lotes, n_um::BIGINT AS n_um_licitante, n_um::DOUBLE / n_lotes AS participacao
FROM g ORDER BY posicao LIMIT 20
