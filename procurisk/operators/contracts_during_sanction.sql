-- Contracts dated strictly inside a sanction of their supplier, once per matching sanction.
SELECT c.id_contrato, c.id_base, s.documento AS cnpj, c.valor AS valor_contrato, c.data AS data_contrato
FROM punicao s JOIN fornecedor f ON s.documento = f.documento JOIN contrato c ON c.id_fornecedor = f.id_fornecedor
WHERE s.inicio_punicao < c.data AND c.data < s.fim_punicao
