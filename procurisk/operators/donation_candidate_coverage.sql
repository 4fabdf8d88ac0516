-- Donations matched to a candidacy by CPF and year, the status and five unmatched examples.
WITH k AS (SELECT DISTINCT cpf, ano FROM candidatura WHERE cpf IS NOT NULL),
f AS (SELECT d.cpf_candidato, k.cpf IS NOT NULL AS hit FROM doacao_campanha d LEFT JOIN k ON k.cpf = d.cpf_candidato AND k.ano = d.ano),
c AS (SELECT count(*) FILTER (WHERE hit) AS a, count(*) FILTER (WHERE NOT hit) AS b FROM f),
x AS (SELECT list(cpf_candidato ORDER BY cpf_candidato) AS e FROM (
        SELECT DISTINCT cpf_candidato FROM f WHERE NOT hit AND cpf_candidato IS NOT NULL ORDER BY 1 LIMIT 5))
SELECT c.a::BIGINT AS n_casados, c.b::BIGINT AS n_sem_par,
       CASE WHEN c.a = 0 OR c.b = 0 THEN 'falha' WHEN c.b > 0 THEN 'aviso' ELSE 'ok' END AS status,
       coalesce(x.e, []) AS exemplos
FROM c, x
