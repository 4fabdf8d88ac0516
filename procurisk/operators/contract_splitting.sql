-- Series of small contracts, at most 30 days apart, that total at least the tender threshold.
WITH s AS (
    SELECT *, CASE WHEN data - lag(data) OVER w <= 30 THEN 0 ELSE 1 END AS first
    FROM contrato WHERE id_avoid = 0 AND data IS NOT NULL AND valor > 0 AND valor < 17600
    WINDOW w AS (PARTITION BY id_base, id_entidade, id_fornecedor ORDER BY data, id_contrato)
), n AS (
    SELECT *, sum(first) OVER (PARTITION BY id_base, id_entidade, id_fornecedor ORDER BY data, id_contrato) AS serie FROM s
)
SELECT id_base, id_entidade, id_fornecedor, min(data) AS inicio, max(data) AS fim, count(*) AS n_contratos,
       sum(valor) AS valor_total, max(valor) AS maior_valor
FROM n GROUP BY id_base, id_entidade, id_fornecedor, serie HAVING count(*) >= 2 AND sum(valor) >= 17600
