-- Days on which a company is barred, joined to periods, and the contracts signed strictly inside each.
WITH s AS (
    SELECT DISTINCT documento, base_origem, inicio_punicao AS a, coalesce(fim_punicao, DATE '9999-12-31') AS z
    FROM punicao WHERE tipo_documento = 'J' AND inicio_punicao <= coalesce(fim_punicao, DATE '9999-12-31')
), starts AS (
    -- A period starts where no sanction begun earlier reaches the day before.
    SELECT DISTINCT documento, a FROM s
    WHERE NOT EXISTS (FROM s o WHERE o.documento = s.documento AND o.a < s.a AND o.z >= s.a - 1)
), periods AS (
    SELECT p.documento, p.a AS inicio, max(s.z) AS z, count(DISTINCT s.base_origem) AS n_listas
    FROM (SELECT *, lead(a, 1, DATE '9999-12-31') OVER (PARTITION BY documento ORDER BY a) AS after FROM starts) p
    JOIN s ON s.documento = p.documento AND s.a >= p.a AND (s.a < p.after OR p.after = DATE '9999-12-31')
    GROUP BY p.documento, p.a
)
SELECT p.documento, inicio, nullif(z, DATE '9999-12-31') AS fim, n_listas,
       count(c.id_contrato) AS n_contratos, coalesce(sum(c.valor), 0) AS valor_contratos
FROM periods p LEFT JOIN (
    SELECT f.documento, c.* FROM contrato c JOIN fornecedor f USING (id_fornecedor) WHERE id_avoid = 0
) c ON c.documento = p.documento AND c.data > p.inicio AND (c.data < p.z OR p.z = DATE '9999-12-31')
GROUP BY ALL
