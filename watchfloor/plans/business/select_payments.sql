SELECT id, client_id, montant, devise, created_at
FROM paiements WHERE statut = 'validé' AND montant BETWEEN 1000 AND 5000
