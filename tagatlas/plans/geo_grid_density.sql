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
)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT photo_id) AS BIGINT) AS photos
FROM geotagged
WHERE lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180
GROUP BY 1, 2
