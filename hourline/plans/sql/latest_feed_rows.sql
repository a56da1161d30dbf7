-- Both feeds' latest rows side by side, with the responses that they came from.
WITH latest AS (
    SELECT *
    FROM ({{parse_responses}})
    QUALIFY response_id = max(response_id) OVER (PARTITION BY city, site_id, feed, ts)
)
SELECT city, site_id, ts,
       weather.response_id AS weather_response_id, air.response_id AS air_response_id,
       weather.* EXCLUDE (
           response_id, ts, city, site_id, feed, pm2_5, pm10, nitrogen_dioxide, ozone),
       air.pm2_5, air.pm10, air.nitrogen_dioxide, air.ozone
FROM (SELECT * FROM latest WHERE feed = 'weather') weather
FULL JOIN (SELECT * FROM latest WHERE feed = 'air') air USING (city, site_id, ts)
