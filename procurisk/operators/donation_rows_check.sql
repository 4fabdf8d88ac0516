-- Per election year: rows, rows without donor ID, IDs starting with zero, and the verdict.
SELECT ano, count(*)::BIGINT AS n_linhas,
       count(*) FILTER (WHERE documento_doador IS NULL OR trim(documento_doador) = '')::BIGINT AS n_sem_documento,
       count(*) FILTER (WHERE starts_with(documento_doador, '0'))::BIGINT AS n_zero_inicial,
       (count(*) FILTER (WHERE documento_doador IS NULL OR trim(documento_doador) = '') = 0
        AND count(*) FILTER (WHERE starts_with(documento_doador, '0')) > 0) AS ok
FROM doacao_campanha GROUP BY ano
