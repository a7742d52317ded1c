SELECT 'contrats' AS origin, type_contrat AS category, count(*) AS records, avg(valeur) AS average,
    NULL::DECIMAL(28, 2) AS total
FROM contrats GROUP BY 2
UNION ALL SELECT 'paiements', statut, count(*), NULL, sum(montant)::DECIMAL(28, 2) FROM paiements GROUP BY 2
UNION ALL SELECT 'employes', departement, count(*), NULL, NULL FROM employes GROUP BY 2
