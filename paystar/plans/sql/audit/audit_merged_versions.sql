-- The versions of the staged keys.
-- uses: all_versions, staged_keys
SELECT * FROM all_versions SEMI JOIN staged_keys USING (dimension, natural_key)
