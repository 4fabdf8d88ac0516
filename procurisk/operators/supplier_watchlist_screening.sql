-- Suppliers on five watch lists: distinct cases, days listed, and their valid contracts.
WITH j AS (
    SELECT fonte, data_coleta, unnest(from_json(CASE fonte WHEN 'falencias' THEN conteudo::JSON WHEN 'embargos' THEN conteudo::JSON->'data'
        ELSE conteudo::JSON->'value' END, '["JSON"]')) AS e
    FROM coleta WHERE fonte IN ('falencias', 'embargos', 'quadro_inabilitados', 'quadro_proibidos')
), c AS (
    SELECT data_coleta, string_split(trim(unnest(string_split(replace(conteudo, chr(13), ''), chr(10))[2:]), '"'), '";"') AS f
    FROM coleta WHERE fonte = 'contas_irregulares'
), listed AS (
    SELECT fonte, data_coleta, CASE fonte WHEN 'falencias' THEN e->>'cnpj' WHEN 'embargos' THEN e->>'CPF_CNPJ_EMBARGADO'
           ELSE coalesce(e->>'CPF', e->>'CPF_CNPJ') END AS parte,
           CASE fonte WHEN 'falencias' THEN e->>'processo' WHEN 'embargos' THEN e->>'SEQ_TAD' ELSE e->>'PAS' END AS caso
    FROM j UNION ALL SELECT 'contas_irregulares', data_coleta, f[2], nullif(f[6], '') FROM c WHERE len(f) > 1
), cases AS (
    SELECT CASE WHEN fonte = 'falencias' AND d <> '' AND length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS documento, fonte,
           count(DISTINCT caso) AS n_casos, min(data_coleta) AS primeira_coleta, max(data_coleta) AS ultima_coleta
    FROM (SELECT *, regexp_replace(parte, '[^0-9]', '', 'g') AS d FROM listed) GROUP BY ALL
)
SELECT k.documento, k.fonte, any_value(n_casos) AS n_casos, any_value(primeira_coleta) AS primeira_coleta,
       any_value(ultima_coleta) AS ultima_coleta, count(t.id_contrato) AS n_contratos, coalesce(sum(t.valor), 0) AS valor_contratos
FROM cases k JOIN supplier_document_normalize s ON s.documento_limpo = k.documento
LEFT JOIN (SELECT * FROM contrato WHERE id_avoid = 0) t ON t.id_fornecedor = s.id_fornecedor
GROUP BY k.documento, k.fonte
