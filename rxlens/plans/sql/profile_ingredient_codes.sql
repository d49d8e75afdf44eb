-- Rows and distinct codes per rule ingredient, all ingredients in rule order.
, ing(ingredient, drug_class, ord) AS (VALUES ('warfarin', 'anticoagulant', 0), ('clopidogrel', 'antiplatelet', 1), ('ibuprofen', 'NSAID', 2), ('naproxen', 'NSAID', 3), ('aspirin', 'NSAID', 4), ('lisinopril', 'ACE_inhibitor', 5), ('enalapril', 'ACE_inhibitor', 6), ('ramipril', 'ACE_inhibitor', 7), ('diazepam', 'benzodiazepine', 8), ('lorazepam', 'benzodiazepine', 9), ('clonazepam', 'benzodiazepine', 10), ('hydrocodone', 'opioid', 11), ('oxycodone', 'opioid', 12), ('tramadol', 'opioid', 13), ('verapamil', 'calcium_channel_blocker', 14), ('simvastatin', 'statin', 15), ('atorvastatin', 'statin', 16))
SELECT i.ingredient, i.drug_class, CAST(COUNT(m.code) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT m.code) AS BIGINT) AS codes
FROM ing i LEFT JOIN medications m ON contains(lower(m.description), i.ingredient)
GROUP BY i.ingredient, i.drug_class, i.ord ORDER BY i.ord
