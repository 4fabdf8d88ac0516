-- Names for matching: accents stripped (NFKD on Latin letters), other non-ASCII dropped, no apostrophes, upper case, single spaces.
SELECT id_fornecedor,
       trim(regexp_replace(upper(replace(regexp_replace(strip_accents(nome), '[^\x00-\x7F]', '', 'g'), '''', '')),
                           '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')) AS nome_normalizado
FROM fornecedor
