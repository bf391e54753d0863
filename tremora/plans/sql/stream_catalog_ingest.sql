-- The streamed catalog table, once all input is processed, equals the batch catalog.
-- uses: c=clean_catalog
SELECT * FROM c
