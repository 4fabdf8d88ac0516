-- Per donor company and election: donations, and its contracts in the two years up to and after the election year.
WITH d AS (
    SELECT documento_doador AS cnpj, ano, sum(valor_doacao) AS valor_doado, count(DISTINCT cpf_candidato) AS n_candidatos,
           coalesce(bool_or(eleito), false) AS doou_a_eleito
    FROM doacao_campanha WHERE length(documento_doador) = 14 AND documento_doador IN (SELECT documento FROM fornecedor)
    GROUP BY 1, 2
), c AS (
    SELECT f.documento AS cnpj, year(c.data) AS y, c.valor FROM contrato c JOIN fornecedor f USING (id_fornecedor) WHERE c.id_avoid = 0
), r AS (
    SELECT d.*, coalesce((SELECT sum(valor) FROM c WHERE c.cnpj = d.cnpj AND c.y BETWEEN d.ano - 1 AND d.ano), 0) AS valor_antes,
           coalesce((SELECT sum(valor) FROM c WHERE c.cnpj = d.cnpj AND c.y BETWEEN d.ano + 1 AND d.ano + 2), 0) AS valor_depois
    FROM d
)
SELECT *, valor_depois - valor_antes AS variacao FROM r
