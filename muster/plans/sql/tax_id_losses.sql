SELECT seq,
       CASE WHEN regexp_full_match(tax_id, '[+-]?') THEN 'blank'
            WHEN regexp_full_match(tax_id, '[0-9]+-[0-9]') THEN 'check_digit'
            WHEN regexp_full_match(tax_id, '[0-9]{1,3}(\.[0-9]{3})+') THEN 'dots'
            WHEN regexp_full_match(tax_id, '[+-]?[0-9]+') THEN 'too_large'
            ELSE 'other' END AS cause,
       CASE cause WHEN 'check_digit' THEN split_part(tax_id, '-', 1)
                  WHEN 'dots' THEN replace(tax_id, '.', '') END AS repaired,
       m.doc_number AS stored_doc_number
FROM (SELECT *, trim(left(tax_identification, 50), ' ') AS tax_id FROM clients) c
LEFT JOIN client_master m ON m.client_id = c.code_number
WHERE tax_id IS NOT NULL AND (NOT regexp_matches(tax_id, '[0-9]') OR c.doc_number IS NULL)
