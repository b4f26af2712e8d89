-- uses: answered
SELECT request_id, cors_kind, cors_allowed FROM routed
