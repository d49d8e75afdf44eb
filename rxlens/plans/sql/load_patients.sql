-- The typed patients table.
SELECT id, birthdate, deathdate, marital, race, ethnicity, gender, city, state, county, zip, lat, lon, healthcare_expenses, healthcare_coverage, income FROM patients
