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
)
SELECT photo_id, lat AS latitude, lon AS longitude, country_id, country, distance FROM candidates
