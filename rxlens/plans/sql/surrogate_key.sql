-- The medication extract with each row's 1-based position in the file.
SELECT row_number() OVER () AS id, * FROM medication_extract
