-- uses: payloads
SELECT * EXCLUDE (payload, object), payload AS rides FROM payloads
