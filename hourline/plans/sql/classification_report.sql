WITH classes AS (
    SELECT forecaster, label,
           count(*) FILTER (is_bad = unhealthy) AS support,
           count(*) FILTER (is_bad = unhealthy AND alert = unhealthy) AS n_correct,
           n_correct / greatest(count(*) FILTER (alert = unhealthy), 1) AS p,
           n_correct / greatest(support, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM ({{forecast_pairs}}),
         (VALUES ('Good/Moderate', false), ('Unhealthy', true)) labels(label, unhealthy)
    GROUP BY forecaster, label
), averages AS (
    SELECT forecaster, sum(support)::BIGINT AS n, sum(n_correct)::BIGINT AS correct,
           [correct / n, avg(p), sum(p * support) / n] AS precisions,
           [correct / n, avg(r), sum(r * support) / n] AS recalls,
           [correct / n, avg(f), sum(f * support) / n] AS f1s
    FROM classes
    GROUP BY forecaster
)
SELECT forecaster, label, p AS "precision", r AS recall, f AS f1, support, n_correct
FROM classes
UNION ALL
SELECT forecaster, unnest(['accuracy', 'macro avg', 'weighted avg']),
       unnest(precisions), unnest(recalls), unnest(f1s), n, correct
FROM averages
