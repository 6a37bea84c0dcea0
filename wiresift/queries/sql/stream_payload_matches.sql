-- uses: payload_similarity_matches
SELECT
    line_id,
    count(place) AS matches,
    min(earlier_line_id) FILTER (place = 1) AS best_line_id,
    max(similarity) AS best_similarity
FROM distinct_payloads LEFT JOIN payload_similarity_matches USING (line_id)
GROUP BY line_id
