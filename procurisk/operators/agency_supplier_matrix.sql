-- Per (base, parent agency, supplier) with a positive valid contract total: the six totals and risk counts.
WITH ag AS (SELECT id_base, id_entidade, id_orgao_superior FROM entidade WHERE id_orgao_superior IS NOT NULL),
c AS (
    SELECT c.id_base, a.id_orgao_superior, c.id_fornecedor, sum(c.valor) AS valor_total_contratos, count(DISTINCT id_contrato) AS n_contratos
    FROM contrato c JOIN ag a ON c.id_entidade = a.id_entidade AND c.id_base = a.id_base
    WHERE c.id_avoid = 0 GROUP BY ALL
), p AS (
    SELECT l.id_base, a.id_orgao_superior, p.id_fornecedor, sum(p.valor) AS valor_total_propostas, count(DISTINCT id_proposta) AS n_propostas,
           sum(CASE WHEN proposta_ganhadora THEN p.valor ELSE 0 END) AS valor_total_propostas_ganhadoras,
           sum(proposta_ganhadora::INT)::BIGINT AS n_propostas_ganhadoras
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote AND p.id_base = l.id_base
    JOIN ag a ON a.id_entidade = l.id_entidade AND a.id_base = l.id_base
    WHERE p.id_avoid = 0 GROUP BY ALL
), t AS (
    SELECT c.*, p.valor_total_propostas, p.n_propostas, p.valor_total_propostas_ganhadoras, p.n_propostas_ganhadoras
    FROM c LEFT JOIN p ON c.id_base = p.id_base AND c.id_orgao_superior = p.id_orgao_superior AND c.id_fornecedor = p.id_fornecedor
    WHERE c.valor_total_contratos > 0
)
SELECT t.id_base, t.id_orgao_superior, t.id_fornecedor, t.valor_total_contratos, t.n_contratos, t.valor_total_propostas, t.n_propostas, t.valor_total_propostas_ganhadoras, t.n_propostas_ganhadoras, r.cnpj_empresa, r.nome_empresa, r.n_socios, r.n_socios_politicos, r.n_cnaes, r.n_cnaes_classes, r.n_cnaes_grupos, r.n_cnaes_divisoes, r.n_punicoes, r.n_socios_punidos, r.n_socios_beneficiarios
FROM t LEFT JOIN supplier_risk_counts r ON r.id_fornecedor = t.id_fornecedor
