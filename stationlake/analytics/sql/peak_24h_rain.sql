-- uses: kept_hours
SELECT * FROM (
    SELECT municipality_id, recorded_at AS window_end, (sum(precipitation_mm) OVER w)::DOUBLE AS rain_24h_mm,
           count(*) OVER w AS hours_in_window
    FROM kept_hours WHERE precipitation_mm >= 0
    WINDOW w AS (PARTITION BY municipality_id ORDER BY epoch_us(recorded_at) RANGE 86399999999 PRECEDING)
)
QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY rain_24h_mm DESC, window_end) = 1
