-- Campaign expenses with the vendor as company and the candidate's greatest name.
WITH names AS (SELECT cpf, max(nome) AS nome FROM candidatura WHERE cpf IS NOT NULL GROUP BY cpf)
SELECT e.documento_fornecedor AS cnpj, n.nome AS nome_candidato, e.cpf_candidato, e.ano, e.partido, e.cargo,
       e.municipio, e.uf, e.eleito, e.valor_despesa
FROM despesa_campanha e LEFT JOIN names n ON n.cpf = e.cpf_candidato
