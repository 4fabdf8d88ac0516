-- Parties under a sanction on 2023-12-31, with the latest end date (null if open-ended).
SELECT documento, tipo_documento, base_origem, count(*)::BIGINT AS n_linhas,
       CASE WHEN count(*) FILTER (WHERE fim_punicao IS NULL) > 0 THEN NULL ELSE max(fim_punicao) END AS fim_max
FROM punicao
WHERE inicio_punicao IS NOT NULL AND inicio_punicao <= DATE '2023-12-31' AND (fim_punicao IS NULL OR fim_punicao >= DATE '2023-12-31')
GROUP BY ALL
