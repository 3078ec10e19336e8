-- The arrays of a payload: what each holds, and the size from which a number no longer fits its column.
SELECT * FROM (VALUES
    ('hourly', 'time', 'time', NULL),
    ('hourly', 'temperature_2m', 'decimal', 1e3),
    ('hourly', 'precipitation', 'decimal', 1e4),
    ('hourly', 'windspeed_10m', 'decimal', 1e4),
    ('hourly', 'relativehumidity_2m', 'whole', NULL),
    ('hourly', 'cloudcover', 'whole', NULL),
    ('hourly', 'visibility', 'decimal', 1e8),
    ('hourly', 'uv_index', 'decimal', 1e2),
    ('hourly', 'surface_pressure', 'decimal', 1e5),
    ('daily', 'time', 'time', NULL),
    ('daily', 'temperature_2m_max', 'decimal', 1e3),
    ('daily', 'temperature_2m_min', 'decimal', 1e3),
    ('daily', 'precipitation_sum', 'decimal', 1e5),
    ('daily', 'windspeed_10m_max', 'decimal', 1e4),
    ('daily', 'sunrise', 'time', NULL),
    ('daily', 'sunset', 'time', NULL),
    ('daily', 'daylight_duration', 'decimal', 1e8),
    ('daily', 'weathercode', 'whole', NULL)
) fields(block, field, kind, too_large)
