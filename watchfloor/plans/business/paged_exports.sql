WITH listed AS (
    SELECT 'client_accounts' AS listing, id, row_number() OVER (ORDER BY id) - 1 AS skipped FROM client_accounts
    UNION ALL SELECT 'paiements', id, row_number() OVER (ORDER BY id) - 1 FROM paiements
    UNION ALL SELECT 'employes', id, row_number() OVER (ORDER BY salaire DESC NULLS FIRST, id) - 1 FROM employes
)
SELECT listing, id, skipped // 100 + 1 AS page_no, (skipped % 100 + 1)::INT AS place FROM listed
