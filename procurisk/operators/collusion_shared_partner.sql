-- Big small-lot winners meeting a firm of another group that lists the same partner (11-char ID and name).
WITH one AS (
    SELECT DISTINCT p.* FROM proposta p JOIN lote l ON p.id_lote = l.id_lote WHERE l.num_propostas <= 4 AND p.id_avoid = 0
), part AS (
    SELECT id_lote, id_base, f.documento AS cnpj, coalesce(bool_or(proposta_ganhadora), false) AS g,
           coalesce(sum(valor), 0) AS v, coalesce(sum(valor) FILTER (WHERE proposta_ganhadora), 0) AS w
    FROM one JOIN fornecedor f USING (id_fornecedor) WHERE f.documento IS NOT NULL GROUP BY ALL
), big AS (
    SELECT cnpj FROM part WHERE g GROUP BY cnpj HAVING sum(w) > 1000000 AND count(DISTINCT id_lote) >= 10
), shared AS (
    SELECT DISTINCT a.cnpj AS x, b.cnpj AS y, a.documento_socio AS cpf
    FROM partner_register_load a JOIN partner_register_load b ON a.documento_socio = b.documento_socio AND a.nome_socio = b.nome_socio
    WHERE a.cnpj IN (SELECT cnpj FROM big) AND length(a.documento_socio) = 11
)
SELECT x.id_base, s.x AS cnpj_empresa_x, s.y AS cnpj_empresa_y, s.cpf AS cpf_socio,
       sum(x.w) AS valor_propostas_ganhadoras_x, sum(y.w) AS valor_propostas_ganhadoras_y, count(*) AS n_lotes_juntos,
       count(*) FILTER (WHERE x.g) AS n_x_ganhou, count(*) FILTER (WHERE y.g) AS n_y_ganhou,
       sum(x.v) AS valor_total_propostas_x, sum(y.v) AS valor_total_propostas_y,
       count(*) FILTER (WHERE x.g) / count(*) AS frequencia_vitorias_x, count(*) FILTER (WHERE y.g) / count(*) AS frequencia_vitorias_y,
       sum(x.w) / nullif(sum(x.v), 0) AS significancia_vitorias_x, sum(y.w) / nullif(sum(y.v), 0) AS significancia_vitorias_y
FROM shared s JOIN part x ON x.cnpj = s.x JOIN part y ON y.cnpj = s.y AND y.id_lote = x.id_lote AND y.id_base = x.id_base
WHERE s.x[1:8] <> s.y[1:8]
GROUP BY x.id_base, s.x, s.y, s.cpf HAVING sum(x.w) >= 1000000 AND count(*) >= 10
