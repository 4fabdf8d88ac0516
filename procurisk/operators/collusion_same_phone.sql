-- Pairs meeting often in small lots whose company documents share a non-empty phone.
WITH q AS (
    SELECT p.id_lote, p.id_base, p.id_fornecedor, p.valor, p.proposta_ganhadora
    FROM proposta p JOIN lote l ON p.id_lote = l.id_lote
    WHERE l.num_propostas BETWEEN 2 AND 7 AND p.id_avoid = 0 AND p.valor IS NOT NULL AND p.id_fornecedor IS NOT NULL
), s AS (
    SELECT x.id_base, x.id_fornecedor AS fx, y.id_fornecedor AS fy, count(*)::BIGINT AS n_lotes_juntos,
           count(*) FILTER (WHERE x.proposta_ganhadora)::BIGINT AS n_x_ganhou, count(*) FILTER (WHERE y.proposta_ganhadora)::BIGINT AS n_y_ganhou,
           (count(*) FILTER (WHERE x.proposta_ganhadora))::DOUBLE / count(*) AS frequencia_vitorias_x,
           (count(*) FILTER (WHERE y.proposta_ganhadora))::DOUBLE / count(*) AS frequencia_vitorias_y,
           sum(CASE WHEN x.proposta_ganhadora THEN x.valor ELSE 0 END) / nullif(sum(x.valor), 0) AS significancia_vitorias_x,
           sum(CASE WHEN y.proposta_ganhadora THEN y.valor ELSE 0 END) / nullif(sum(y.valor), 0) AS significancia_vitorias_y,
           sum(x.valor) AS valor_total_propostas_x, sum(y.valor) AS valor_total_propostas_y
    FROM q x JOIN q y ON x.id_lote = y.id_lote AND x.id_fornecedor <> y.id_fornecedor
    GROUP BY x.id_base, x.id_fornecedor, y.id_fornecedor
), ph AS (
    SELECT DISTINCT CASE WHEN length(cnpj) < 14 THEN lpad(cnpj, 14, '0') ELSE cnpj END AS cnpj, json_extract_string(dados, '$.ddd_telefone_1') AS tel FROM empresa_documento
    WHERE json_extract_string(dados, '$.ddd_telefone_1') IS NOT NULL AND json_extract_string(dados, '$.ddd_telefone_1') <> ''
)
SELECT DISTINCT px.tel AS telefone, s.id_base, a.documento AS cnpj_empresa_x, a.nome AS nome_empresa_x,
       b.documento AS cnpj_empresa_y, b.nome AS nome_empresa_y, n_lotes_juntos, n_x_ganhou, n_y_ganhou,
       frequencia_vitorias_x, frequencia_vitorias_y, significancia_vitorias_x, significancia_vitorias_y,
       valor_total_propostas_x, valor_total_propostas_y
FROM s JOIN fornecedor a ON s.fx = a.id_fornecedor JOIN fornecedor b ON s.fy = b.id_fornecedor
JOIN ph px ON px.cnpj = a.documento JOIN ph py ON py.cnpj = b.documento AND py.tel = px.tel
WHERE n_lotes_juntos >= 2 AND (frequencia_vitorias_x > 0.3 OR frequencia_vitorias_y > 0.3)
