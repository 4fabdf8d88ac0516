-- Commitments and payments of companies, each entry as first collected, and payments made under a sanction.
WITH entries AS (
    SELECT fonte, data_coleta, generate_subscripts(l, 1) AS n, string_split(trim(unnest(l), '"'), '";"') AS f
    FROM (SELECT fonte, data_coleta, string_split(replace(conteudo, chr(13), ''), chr(10)) AS l FROM coleta WHERE fonte IN ('empenho', 'pagamento'))
), firsts AS (
    SELECT fonte, f[1] AS k, arg_min(f, (data_coleta, n)) AS f FROM entries WHERE f[1] <> '' GROUP BY ALL
), e AS (
    SELECT f[17] AS cnpj, replace(f[62], ',', '.')::DOUBLE AS v FROM firsts WHERE fonte = 'empenho'
), p AS (
    SELECT f[16] AS cnpj, replace(f[33], ',', '.')::DOUBLE AS v, EXISTS (
        FROM punicao s WHERE s.tipo_documento = 'J' AND s.documento = f[16] AND s.inicio_punicao <= strptime(f[3], '%d/%m/%Y')
        AND coalesce(s.fim_punicao, DATE '9999-12-31') >= strptime(f[3], '%d/%m/%Y')) AS barred
    FROM firsts WHERE fonte = 'pagamento'
)
SELECT cnpj, count(*) FILTER (kind = 'e') AS n_empenhos, coalesce(sum(v) FILTER (kind = 'e'), 0) AS valor_empenhado,
       count(*) FILTER (kind = 'p') AS n_pagamentos, coalesce(sum(v) FILTER (kind = 'p'), 0) AS valor_pago,
       count(*) FILTER (barred) AS n_pagos_sob_punicao, coalesce(sum(v) FILTER (barred), 0) AS valor_pago_sob_punicao
FROM (SELECT cnpj, v, 'e' AS kind, false AS barred FROM e UNION ALL SELECT cnpj, v, 'p', barred FROM p)
WHERE regexp_full_match(cnpj, '[0-9]{14}') GROUP BY cnpj
