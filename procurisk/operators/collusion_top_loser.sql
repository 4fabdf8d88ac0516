-- Per system and year: a firm that almost never wins small lots, and the firm that keeps beating it.
WITH one AS (
    SELECT DISTINCT * FROM proposta WHERE id_avoid = 0 AND id_fornecedor IS NOT NULL
), part AS (
    SELECT b.id_base, year(l.data) AS ano, b.id_lote, b.id_fornecedor AS f, l.num_propostas AS n, l.num_propostas BETWEEN 2 AND 5 AS small,
           coalesce(bool_or(b.proposta_ganhadora), false) AS g, coalesce(sum(b.valor) FILTER (WHERE b.proposta_ganhadora), 0) AS w
    FROM one b JOIN lote l ON l.id_lote = b.id_lote AND l.id_base = b.id_base WHERE l.data IS NOT NULL GROUP BY ALL
), y AS (
    SELECT id_base, ano, f, count(*) AS lots, count(*) FILTER (WHERE g) AS wins, sum(w) AS won, avg(n) AS mean
    FROM part WHERE small GROUP BY ALL
), busy AS (
    SELECT id_base, id_fornecedor AS f FROM (SELECT id_base, id_fornecedor, sum(valor) AS c FROM contrato WHERE id_avoid = 0 GROUP BY ALL)
    JOIN (SELECT id_base, id_fornecedor, sum(valor) AS p FROM one GROUP BY ALL) USING (id_base, id_fornecedor)
    WHERE c > 0.03 * p OR c > 1000000
), loser AS (
    SELECT * FROM y WHERE lots >= 2 AND won < 3000000 AND wins * 100 <= 3 * lots AND (id_base, f) NOT IN (SELECT (id_base, f) FROM busy)
), over_loser AS (
    SELECT id_base, ano, f, count(*) AS k, sum(w) AS v FROM part WHERE small AND g
    AND id_lote IN (SELECT id_lote FROM part JOIN loser USING (id_base, ano, f) WHERE small)
    GROUP BY ALL
), winner AS (
    SELECT y.* FROM y JOIN over_loser USING (id_base, ano, f)
    WHERE k * 10 > 4 * wins AND v > 0.4 * won AND (id_base, ano, f) NOT IN (SELECT (id_base, ano, f) FROM loser)
), pairs AS (
    SELECT a.id_base, a.ano, a.f AS fw, b.f AS fl, count(*) FILTER (WHERE a.small) AS lots, count(*) FILTER (WHERE a.small AND a.g) AS wins,
           coalesce(sum(a.w) FILTER (WHERE a.small), 0) AS won, avg(a.n) AS mean
    FROM part a JOIN part b ON a.id_lote = b.id_lote AND a.id_base = b.id_base
    WHERE (a.id_base, a.ano, a.f) IN (SELECT (id_base, ano, f) FROM winner) AND (b.id_base, b.ano, b.f) IN (SELECT (id_base, ano, f) FROM loser)
    GROUP BY ALL
)
SELECT p.id_base, p.ano::INT AS ano, sw.documento AS cnpj_empresa_vencedora, sl.documento AS cnpj_empresa_top_loser,
       sw.nome AS nome_empresa_vencedora, sl.nome AS nome_empresa_top_loser, p.lots AS n_lotes_nao_competitivos_juntas,
       p.wins AS n_vitorias_sobre_esta_top_loser_nao_competitivo, p.won AS valor_total_vencido_sobre_esta_top_loser_nao_competitivo,
       w.lots AS n_lotes_nao_competitivos_vencedora, l.lots AS n_lotes_nao_competitivos_loser,
       p.mean AS n_medio_licitantes_juntas_todos_lotes, w.mean AS n_medio_licitantes_vencedora_todos_lotes,
       l.mean AS n_medio_licitantes_loser_todos_lotes
FROM pairs p JOIN winner w ON w.id_base = p.id_base AND w.ano = p.ano AND w.f = p.fw
JOIN loser l ON l.id_base = p.id_base AND l.ano = p.ano AND l.f = p.fl
JOIN fornecedor sw ON sw.id_fornecedor = p.fw JOIN fornecedor sl ON sl.id_fornecedor = p.fl
WHERE p.lots >= 2 AND p.wins >= 3 AND p.won > 0
