WITH RECURSIVE links AS (
    SELECT client_id, doc_number, 0 AS records FROM client_master
    UNION ALL SELECT code_number, doc_number, 1 FROM clients WHERE code_number IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.client_id AS here, b.client_id AS there FROM links a JOIN links b USING (doc_number)),
reachable(client_id, other_id) AS (
    SELECT client_id, client_id FROM links
    UNION SELECT client_id, there FROM reachable JOIN neighbours ON here = other_id
),
members AS (SELECT client_id, min(other_id) AS group_id FROM reachable GROUP BY client_id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT client_id) AS group_ids, count(DISTINCT doc_number) AS group_documents,
           sum(records)::BIGINT AS group_records
    FROM members JOIN links USING (client_id)
    GROUP BY group_id
) USING (group_id)
