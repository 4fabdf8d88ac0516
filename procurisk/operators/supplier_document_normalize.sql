-- Supplier tax IDs as digits of standard length, with person/company type and group root.
WITH d AS (SELECT id_fornecedor, regexp_replace(documento, '[^0-9]', '', 'g') AS dg FROM fornecedor),
n AS (
    SELECT id_fornecedor,
           CASE WHEN length(dg) BETWEEN 1 AND 11 THEN lpad(dg, 11, '0') WHEN length(dg) BETWEEN 12 AND 14 THEN lpad(dg, 14, '0') END AS documento_limpo,
           CASE WHEN length(dg) BETWEEN 1 AND 11 THEN 'F' WHEN length(dg) BETWEEN 12 AND 14 THEN 'J' END AS tipo,
           CASE WHEN length(dg) BETWEEN 12 AND 14 THEN substring(lpad(dg, 14, '0'), 1, 8) END AS raiz
    FROM d
)
SELECT id_fornecedor, documento_limpo, tipo, raiz FROM n
