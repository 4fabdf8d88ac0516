-- Payment history per (NIS, programme): first and last month and the last month's total.
WITH m AS (
    SELECT nis_beneficiario, id_tipo_beneficio, ano_referencia * 100 + mes_referencia AS ym, sum(valor_parcela) AS v,
           first(cpf_beneficiario_anonimizado ORDER BY cpf_beneficiario_anonimizado DESC NULLS LAST, nome_beneficiario DESC NULLS LAST) AS cpf,
           first(nome_beneficiario ORDER BY cpf_beneficiario_anonimizado DESC NULLS LAST, nome_beneficiario DESC NULLS LAST) AS nome
    FROM beneficios_sociais WHERE nis_beneficiario IS NOT NULL GROUP BY ALL
), g AS (
    SELECT nis_beneficiario, id_tipo_beneficio, min(ym) AS f, max(ym) AS l FROM m GROUP BY ALL
)
SELECT g.nis_beneficiario, g.id_tipo_beneficio AS nome_beneficio, m.cpf AS cpf_anonimizado, m.nome AS nome_beneficiario,
       printf('%04d-%02d', g.f // 100, g.f % 100) AS mes_primeiro_recebimento,
       printf('%04d-%02d', g.l // 100, g.l % 100) AS mes_ultimo_recebimento, m.v AS valor_ultima_parcela
FROM g JOIN m ON m.nis_beneficiario = g.nis_beneficiario AND m.id_tipo_beneficio = g.id_tipo_beneficio AND m.ym = g.l
