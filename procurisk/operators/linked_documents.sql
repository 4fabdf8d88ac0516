-- Documents that collected suspension pages link to, and when each was itself collected.
WITH links AS (
    SELECT replace(unnest(regexp_extract_all(conteudo, 'class="xl70"><a href="([^"]*)"', 1)), '&amp;', '&') AS link,
           data_coleta
    FROM coleta WHERE fonte = 'afastamentos'
), listed AS (
    SELECT link, min(data_coleta) AS primeira_listagem, max(data_coleta) AS ultima_listagem FROM links GROUP BY link
), collected AS (SELECT url, min(data_coleta) AS coletado_em FROM coleta GROUP BY url)
SELECT link, primeira_listagem, ultima_listagem, coletado_em FROM listed LEFT JOIN collected ON url = link
