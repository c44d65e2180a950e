-- The newest usable answer for each place and day.
WITH bodies AS (
    SELECT DISTINCT latitude, longitude, response_id, fetched_at, body
    FROM weather_responses WHERE http_status = 200 AND json_valid(body)
), arrays AS MATERIALIZED (
    SELECT struct_pack(latitude, longitude, response_id, fetched_at) AS origin,
           unnest(from_json(body, '{"daily": {
               "time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
               "precipitation_sum": ["DOUBLE"], "wind_speed_10m_max": ["DOUBLE"], "weathercode": ["INTEGER"],
               "relative_humidity_2m_max": ["DOUBLE"], "relative_humidity_2m_mean": ["DOUBLE"],
               "cloudcover_mean": ["DOUBLE"], "shortwave_radiation_sum": ["DOUBLE"], "snowfall_sum": ["DOUBLE"]
           }}').daily)
    FROM bodies
), elements AS MATERIALIZED (
    SELECT origin.*, generate_subscripts(time, 1) AS place, unnest(COLUMNS(* EXCLUDE (origin)))
    FROM arrays WHERE len(COLUMNS(* EXCLUDE (origin))) = len(time)
)
SELECT latitude, longitude, try_cast(time AS DATE) AS day, response_id, fetched_at,
       temperature_2m_max AS temp_max, temperature_2m_min AS temp_min, precipitation_sum AS precipitation,
       wind_speed_10m_max AS wind_speed_max, weathercode,
       relative_humidity_2m_max AS humidity_max, relative_humidity_2m_mean AS humidity_mean,
       cloudcover_mean AS cloudcover, shortwave_radiation_sum AS solar_radiation, snowfall_sum AS snowfall
FROM elements
WHERE regexp_full_match(time, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
QUALIFY rank() OVER (PARTITION BY latitude, longitude, day ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
