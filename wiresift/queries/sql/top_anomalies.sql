-- uses: finite_scores
SELECT
    model,
    CAST(row_number() OVER (PARTITION BY model ORDER BY if(model = 'autoencoder', -x, x), row_id) AS INTEGER) AS place,
    row_id, x AS score, src_ip, dst_ip, dst_port, protocol
FROM finite_scores LEFT JOIN run_flows USING (row_id)
QUALIFY place <= 100
