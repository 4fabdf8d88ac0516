-- Per buyer with a valid contract or bid: totals of its own base, and distinct
-- lots and suppliers over all bases.
WITH business AS (
    SELECT id_base, id_entidade, id_fornecedor, valor, id_contrato, NULL AS id_proposta, NULL AS id_lote, false AS won
    FROM contrato WHERE id_avoid = 0
    UNION ALL
    SELECT lote.id_base, lote.id_entidade, id_fornecedor, valor, NULL, id_proposta, id_lote, coalesce(proposta_ganhadora, false)
    FROM proposta JOIN lote USING (id_lote) WHERE id_avoid = 0
)
SELECT
    e.id_base,
    e.id_entidade,
    any_value(e.nome) AS nome_entidade,
    count(DISTINCT id_contrato) FILTER (b.id_base = e.id_base) AS n_contratos,
    coalesce(sum(valor) FILTER (b.id_base = e.id_base AND id_contrato IS NOT NULL), 0) AS valor_total_contratos,
    count(DISTINCT id_proposta) FILTER (b.id_base = e.id_base) AS n_propostas,
    coalesce(sum(valor) FILTER (b.id_base = e.id_base AND id_lote IS NOT NULL), 0) AS valor_total_propostas,
    count(*) FILTER (b.id_base = e.id_base AND won) AS n_propostas_ganhadoras,
    coalesce(sum(valor) FILTER (b.id_base = e.id_base AND won), 0) AS valor_total_propostas_ganhadoras,
    count(DISTINCT id_lote) AS n_lotes,
    count(DISTINCT id_fornecedor) FILTER (id_lote IS NOT NULL) AS n_licitantes,
    count(DISTINCT id_fornecedor) FILTER (won) AS n_licitantes_ganhadores,
    count(DISTINCT id_fornecedor) FILTER (id_lote IS NULL) AS n_contratados
FROM entidade AS e
JOIN business AS b ON b.id_entidade = e.id_entidade
GROUP BY e.id_base, e.id_entidade
HAVING n_contratos > 0 OR n_propostas > 0
