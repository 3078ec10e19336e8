-- Compares all pairs, which only a small table allows.
WITH points AS (SELECT municipality_id AS id, radians(lat) AS phi, radians(lon) AS lambda_ FROM dim_municipalities),
pairs AS (
    SELECT a.id AS municipality_id, b.id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1, abs(
               sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lambda_ - a.lambda_) / 2) ** 2
           )))))::BIGINT AS distance_m
    FROM points a JOIN points b ON a.id <> b.id
)
SELECT municipality_id,
       (row_number() OVER (PARTITION BY municipality_id ORDER BY distance_m, neighbour_id))::INTEGER AS neighbour_rank,
       neighbour_id, distance_m
FROM pairs QUALIFY neighbour_rank <= 5
