-- The medication extract as read back from CSV: empty text comes back as null.
SELECT CASE WHEN start = '' THEN NULL ELSE start END AS start, CASE WHEN stop = '' THEN NULL ELSE stop END AS stop, CASE WHEN patient = '' THEN NULL ELSE patient END AS patient, CASE WHEN payer = '' THEN NULL ELSE payer END AS payer, CASE WHEN encounter = '' THEN NULL ELSE encounter END AS encounter, CASE WHEN code = '' THEN NULL ELSE code END AS code, CASE WHEN description = '' THEN NULL ELSE description END AS description, CASE WHEN base_cost = '' THEN NULL ELSE base_cost END AS base_cost, CASE WHEN payer_coverage = '' THEN NULL ELSE payer_coverage END AS payer_coverage, CASE WHEN dispenses = '' THEN NULL ELSE dispenses END AS dispenses, CASE WHEN totalcost = '' THEN NULL ELSE totalcost END AS totalcost, CASE WHEN reasoncode = '' THEN NULL ELSE reasoncode END AS reasoncode, CASE WHEN reasondescription = '' THEN NULL ELSE reasondescription END AS reasondescription FROM medication_extract
