-- Below 10,000 prices per group the percentile sketch is exact, so it returns this order statistic.
-- Median and 90th percentile unit price of valid bids per (base, buyer, unit): the ceil(p*n)-th smallest price.
WITH b AS (
    SELECT p.id_base, l.id_entidade, upper(trim(p.unidade)) AS unidade, p.valor_unitario
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE p.id_avoid = 0 AND p.valor_unitario IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id_base, id_entidade, unidade ORDER BY valor_unitario) AS k,
           count(*) OVER (PARTITION BY id_base, id_entidade, unidade) AS n
    FROM b
)
SELECT id_base, id_entidade, unidade, max(n)::BIGINT AS n,
       max(valor_unitario) FILTER (WHERE k = greatest(1, ceil(0.5 * n))) AS p50,
       max(valor_unitario) FILTER (WHERE k = greatest(1, ceil(0.9 * n))) AS p90
FROM r GROUP BY id_base, id_entidade, unidade
