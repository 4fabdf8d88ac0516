-- Robust log-scale z-score of each valid unit price within its lot (lower median, MAD floored at 5%).
WITH b AS (
    SELECT id_proposta, id_base, id_lote, id_fornecedor, valor_unitario FROM proposta WHERE id_avoid = 0 AND valor_unitario > 0
), m AS (
    SELECT id_lote, quantile_disc(valor_unitario, 0.5) AS mediana_lote, count(*)::BIGINT AS n_comparaveis FROM b GROUP BY id_lote
), d AS (
    SELECT b.*, m.mediana_lote, m.n_comparaveis, ln(b.valor_unitario / m.mediana_lote) AS desvio_log FROM b JOIN m USING (id_lote)
), s AS (
    SELECT id_lote, quantile_disc(abs(desvio_log), 0.5) AS mad_log FROM d GROUP BY id_lote
)
SELECT d.id_proposta, d.id_base, d.id_lote, d.id_fornecedor, d.valor_unitario, d.mediana_lote, d.n_comparaveis, d.desvio_log,
       abs(d.desvio_log) / (greatest(s.mad_log, 0.05) * 1.4826) AS escore,
       abs(d.desvio_log) / (greatest(s.mad_log, 0.05) * 1.4826) > 3.5 AND d.n_comparaveis >= 3 AS anomala
FROM d JOIN s USING (id_lote)
