-- uses: loaded_usage
SELECT * EXCLUDE (loaded_at) FROM loaded_usage
