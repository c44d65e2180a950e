-- The current weather of each place and day.
-- uses: stream_weather_upsert
SELECT * EXCLUDE (fetched_at) FROM stream_weather_upsert
