-- (cpf, ano) pairs occurring in more than one candidacy row.
SELECT cpf, ano, count(*)::BIGINT AS n_linhas FROM candidatura WHERE cpf IS NOT NULL GROUP BY ALL HAVING count(*) > 1
