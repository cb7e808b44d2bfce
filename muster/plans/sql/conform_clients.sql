SELECT seq, code_number, left(commercial_name, 200) AS name, left(business_name, 200) AS legal_name,
       left(acronym, 5) AS acronym,
       if(lower(rtrim(left(identification_type, 20), ' ')) = 'cc', 2, 1) AS doc_type,
       doc_number, 1 AS client_type, is_active AS active
FROM clients
