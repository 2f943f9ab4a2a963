-- Every line that is not loaded.
FROM fates WHERE reason IS NOT NULL
