-- uses: payload_store_ingest
SELECT min(line_id) AS line_id, payload FROM payload_store_ingest GROUP BY payload
