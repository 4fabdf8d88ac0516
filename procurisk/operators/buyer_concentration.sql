-- Herfindahl index and largest supplier share of each buyer's valid positive contract spending.
WITH per AS (
    SELECT id_base, id_entidade, id_fornecedor, sum(valor) AS v FROM contrato WHERE id_avoid = 0 AND valor > 0 GROUP BY ALL
), tot AS (SELECT id_base, id_entidade, sum(v) AS t, count(*) AS n, sum(v * v) AS sq FROM per GROUP BY ALL),
top AS (
    SELECT id_base, id_entidade, id_fornecedor, v,
           row_number() OVER (PARTITION BY id_base, id_entidade ORDER BY v DESC, id_fornecedor) AS r FROM per
)
SELECT tot.id_base, tot.id_entidade, tot.t AS valor_total, tot.n::BIGINT AS n_fornecedores, tot.sq / (tot.t * tot.t) AS hhi,
       top.id_fornecedor AS maior_fornecedor, top.v / tot.t AS maior_participacao
FROM tot JOIN top ON tot.id_base = top.id_base AND tot.id_entidade = top.id_entidade AND top.r = 1
