-- Every partner of every document, once per registered person whose name and CPF digits fit.
WITH s AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM partner_register_load)
SELECT s.cnpj, coalesce(p.cpf, s.documento_socio) AS documento_socio, s.nome_socio,
       count(p.cpf) OVER (PARTITION BY s.n) AS n_pessoas, s.recebido_em
FROM s LEFT JOIN pessoa p ON p.nome = s.nome_socio AND s.documento_socio = '***' || substr(p.cpf, 4, 6) || '**'
