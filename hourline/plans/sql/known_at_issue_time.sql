SELECT forecast_id, issued.ts, known.reading_id, known.ts AS known_ts,
       if(isfinite(known.pm2_5), known.pm2_5, NULL) AS known_pm2_5,
       epoch(issued.ts - known.ts) / 3600 AS age_hours,
       known.reading_id < known.last_id AS corrected_later
FROM (SELECT DISTINCT forecast_id, city, site_id, ts, issued_at FROM forecasts) issued
LEFT JOIN (
    SELECT *, max(reading_id) OVER (PARTITION BY city, site_id, ts) AS last_id
    FROM observations
    WHERE ts = date_trunc('hour', ts)
) known
  ON known.city = issued.city AND known.site_id = issued.site_id
 AND known.ts < issued.ts AND known.fetched_at <= issued.issued_at
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY known.ts DESC, reading_id DESC) = 1
