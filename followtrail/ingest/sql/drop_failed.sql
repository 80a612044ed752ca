-- The profiles that are fit to be stored.
-- uses: extract_profiles
SELECT * EXCLUDE (outcome) FROM extract_profiles WHERE outcome = 'ok'
