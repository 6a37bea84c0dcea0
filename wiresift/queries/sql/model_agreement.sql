SELECT
    count(*) AS flows,
    count(*) FILTER (f = 1 AND a = 1) AS both_anomaly,
    count(*) FILTER (f > a) AS only_forest,
    count(*) FILTER (f < a) AS only_autoencoder,
    count(*) FILTER (f = 0 AND a = 0) AS neither,
    coalesce(avg(f), 0) AS forest_share,
    coalesce(avg(a), 0) AS autoencoder_share,
    coalesce(avg(f * a), 0) AS both_share,
    coalesce(avg(if(f = a, 1, 0)), 0) AS equal_share,
    nullif(corr(f, a), 'nan') AS corr_forest_autoencoder,
    nullif(corr(f, kmeans_cluster), 'nan') AS corr_forest_cluster,
    nullif(corr(a, kmeans_cluster), 'nan') AS corr_autoencoder_cluster
FROM (SELECT *, if(isolation_forest = -1, 1, 0) AS f, if(autoencoder = -1, 1, 0) AS a FROM run_predictions)
