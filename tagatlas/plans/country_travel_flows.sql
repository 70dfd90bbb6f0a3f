WITH latest AS (
    SELECT DISTINCT photo_id, user_nsid, date_taken, latitude, longitude FROM (
        SELECT * FROM photos QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY photo_id)
    )
),
placed AS (
    SELECT photo_id, user_nsid, TRY_CAST(date_taken AS TIMESTAMP) AS taken,
           TRY_CAST(trim(latitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lat, TRY_CAST(trim(longitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lon
    FROM latest
    WHERE regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0') AND date_taken <> '1970-01-01 00:00:00.0'
),
located AS (
    SELECT p.photo_id, p.user_nsid, p.taken, b.country
    FROM placed p JOIN country_boxes b ON b.min_lat <= p.lat AND p.lat <= b.max_lat AND b.min_lon <= p.lon AND p.lon <= b.max_lon
    WHERE p.taken IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.photo_id
        ORDER BY sqrt((b.centre_lat - p.lat) * (b.centre_lat - p.lat) + (b.centre_lon - p.lon) * (b.centre_lon - p.lon)), b.country_id
    ) = 1
),
steps AS (SELECT user_nsid, lag(country) OVER (PARTITION BY user_nsid ORDER BY taken, photo_id) AS from_country, country AS to_country FROM located)
SELECT from_country, to_country, count(*) AS moves, count(DISTINCT user_nsid) AS users
FROM steps WHERE from_country <> to_country GROUP BY 1, 2
