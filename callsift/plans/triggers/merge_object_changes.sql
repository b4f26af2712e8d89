-- uses: applied_changes
SELECT table_slug, object_id, state, amount, ts AS updated_at FROM applied_changes
QUALIFY place = max(place) OVER (PARTITION BY table_slug, object_id) AND alive
