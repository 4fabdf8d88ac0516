-- Donations with the donor as company.
SELECT documento_doador AS cnpj, nome_candidato, cpf_candidato, ano, partido, cargo, municipio, uf, eleito, valor_doacao AS valor_doado
FROM doacao_campanha
