WITH geo AS (
    SELECT row_number() OVER () AS rid, photo_id,
           TRY_CAST(trim(latitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lat,
           TRY_CAST(trim(longitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lon,
           user_tags, user_nsid, date_uploaded, capture_device, media_marker
    FROM photos
    WHERE latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL AND longitude <> ''
      AND user_tags IS NOT NULL AND user_tags <> ''
),
geotagged AS (
    SELECT * FROM geo WHERE lat IS NOT NULL AND lon IS NOT NULL
),
candidates AS (
    SELECT g.*, b.country_id, b.country,
           sqrt((b.centre_lat - g.lat) * (b.centre_lat - g.lat) + (b.centre_lon - g.lon) * (b.centre_lon - g.lon)) AS distance
    FROM geotagged g JOIN country_boxes b
      ON b.min_lat <= g.lat AND g.lat <= b.max_lat AND b.min_lon <= g.lon AND g.lon <= b.max_lon
),
located AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY rid ORDER BY distance, country_id) = 1
),
dev AS (
    SELECT country, photo_id, url_decode(replace(regexp_replace(regexp_replace(replace(capture_device, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) AS device FROM located
    WHERE capture_device IS NOT NULL AND capture_device <> '' AND NOT (strpos(regexp_replace(capture_device, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0)
),
counted AS (SELECT country, device, count(DISTINCT photo_id) AS n FROM dev GROUP BY 1, 2)
SELECT country, device, CAST(n AS BIGINT) AS n, CAST(r AS INTEGER) AS device_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, device) AS r FROM counted
) WHERE r <= 3
