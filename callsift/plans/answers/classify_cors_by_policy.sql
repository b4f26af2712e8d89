-- uses: by_own_policy
SELECT request_id, cors_kind, cors_kind <> 'none' AND denial IS NULL AS cors_allowed, denial
FROM by_own_policy
