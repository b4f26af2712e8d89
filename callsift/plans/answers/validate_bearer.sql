-- uses: checked
SELECT request_id, token_error IS NULL AS accepted, token_error AS auth_error FROM checked
