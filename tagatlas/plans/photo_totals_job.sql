WITH latest AS (
    SELECT DISTINCT photo_id, user_nsid, date_uploaded, license_url, latitude, longitude, media_marker FROM (
        SELECT * FROM photos QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY photo_id)
    )
),
typed AS (
    SELECT photo_id, user_nsid, media_marker, nullif(license_url, '') AS license_url,
           CAST(year(make_timestamp(TRY_CAST(date_uploaded AS BIGINT) * 1000000)) AS INTEGER) AS year,
           TRY_CAST(trim(latitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lat, TRY_CAST(trim(longitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS lon
    FROM latest
),
placed AS (
    SELECT t.*, b.country FROM typed t
    LEFT JOIN country_boxes b ON b.min_lat <= t.lat AND t.lat <= b.max_lat AND b.min_lon <= t.lon AND t.lon <= b.max_lon
    QUALIFY row_number() OVER (
        PARTITION BY t.photo_id
        ORDER BY sqrt((b.centre_lat - t.lat) * (b.centre_lat - t.lat) + (b.centre_lon - t.lon) * (b.centre_lon - t.lon)), b.country_id
    ) = 1
)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(license_url) = 0 THEN 'license_url' END) AS grouped_by,
       country, year, license_url, count(*) AS photos, count(*) FILTER (WHERE media_marker = '1') AS videos, count(DISTINCT user_nsid) AS users
FROM placed GROUP BY CUBE (country, year, license_url)
