-- Listed warrants, the days that list them, and the number of their detail record once there is one.
WITH listed AS (
    SELECT (e->>'id')::BIGINT AS id_mandado, data_coleta
    FROM (SELECT data_coleta, unnest(from_json(conteudo, '["JSON"]')) AS e FROM coleta WHERE fonte = 'mandados')
)
SELECT l.id_mandado, min(data_coleta) AS primeira_lista, max(data_coleta) AS ultima_lista,
       count(DISTINCT data_coleta) AS n_listas, bool_and(d.id_mandado IS NULL) AS aguarda_detalhe,
       max(d.dados::JSON->>'numeroPeca') AS numero_peca
FROM listed l LEFT JOIN mandado_detalhe d ON d.id_mandado = l.id_mandado
WHERE l.id_mandado IS NOT NULL GROUP BY l.id_mandado
