SELECT (SELECT count(*) FROM client_accounts) AS client_rows, (SELECT count(*) FROM paiements) AS payment_rows,
    (SELECT count(*) FROM contrats) AS contract_rows, (SELECT count(*) FROM employes) AS staff_rows,
    count(*) AS validated_payments, avg(montant) AS validated_average
FROM paiements WHERE statut = 'validé'
