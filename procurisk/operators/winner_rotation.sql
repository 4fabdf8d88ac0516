-- Pairs of suppliers whose lots with one buyer one of them won and the other lost, in order of date.
WITH b AS (
    SELECT p.id_base, l.id_entidade, p.id_lote, l.data, p.id_fornecedor AS f, coalesce(bool_or(p.proposta_ganhadora), false) AS g
    FROM proposta p JOIN lote l ON l.id_lote = p.id_lote AND l.id_base = p.id_base
    WHERE p.id_avoid = 0 AND p.id_fornecedor IS NOT NULL AND l.data IS NOT NULL GROUP BY ALL
), m AS (
    SELECT x.id_base, x.id_entidade, x.f AS fx, y.f AS fy, x.g,
           x.g <> lag(x.g) OVER (PARTITION BY x.id_base, x.id_entidade, x.f, y.f ORDER BY x.data, x.id_lote) AS troca
    FROM b x JOIN b y ON x.id_lote = y.id_lote AND x.id_base = y.id_base AND x.f < y.f AND x.g <> y.g
)
SELECT id_base, id_entidade, fx AS id_fornecedor_x, fy AS id_fornecedor_y, count(*) AS n_lotes,
       count(*) FILTER (WHERE g) AS n_vitorias_x, count(*) FILTER (WHERE NOT g) AS n_vitorias_y,
       count(*) FILTER (WHERE troca) AS n_trocas, count(*) FILTER (WHERE troca) / (count(*) - 1) AS taxa_troca
FROM m GROUP BY 1, 2, 3, 4 HAVING count(*) >= 4 AND bool_or(g) AND NOT bool_and(g)
