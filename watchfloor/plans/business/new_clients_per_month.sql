SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS new_clients FROM client_accounts GROUP BY 1
