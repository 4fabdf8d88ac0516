-- Employees per company and year; of several declarations of one year the greatest counts.
SELECT cnpj, max(n_vinculos) FILTER (WHERE ano = 2010)::BIGINT AS n_funcionarios_2010,
       max(n_vinculos) FILTER (WHERE ano = 2011)::BIGINT AS n_funcionarios_2011,
       max(n_vinculos) FILTER (WHERE ano = 2012)::BIGINT AS n_funcionarios_2012,
       max(n_vinculos) FILTER (WHERE ano = 2013)::BIGINT AS n_funcionarios_2013,
       max(n_vinculos) FILTER (WHERE ano = 2014)::BIGINT AS n_funcionarios_2014,
       max(n_vinculos) FILTER (WHERE ano = 2015)::BIGINT AS n_funcionarios_2015,
       max(n_vinculos) FILTER (WHERE ano = 2016)::BIGINT AS n_funcionarios_2016,
       max(n_vinculos) FILTER (WHERE ano = 2017)::BIGINT AS n_funcionarios_2017,
       max(n_vinculos) FILTER (WHERE ano = 2018)::BIGINT AS n_funcionarios_2018
FROM (SELECT lpad(cnpj, 14, '0') AS cnpj, ano, n_vinculos FROM funcionarios_empresa) GROUP BY cnpj
