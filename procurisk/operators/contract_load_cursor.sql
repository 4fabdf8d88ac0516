-- Next day to load: the latest contract date plus one, or 2014-01-01.
SELECT coalesce(max(data) + 1, DATE '2014-01-01') AS proximo_dia FROM contrato
