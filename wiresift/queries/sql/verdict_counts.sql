-- uses: model_flags
SELECT
    model,
    unnest(['normal', 'anomaly']) AS verdict,
    unnest([total - anomalies, anomalies]) AS flows,
    unnest([total - anomalies, anomalies]) / total AS share
FROM (SELECT model, count(*) AS total, count(*) FILTER (flagged) AS anomalies FROM model_flags GROUP BY model)
