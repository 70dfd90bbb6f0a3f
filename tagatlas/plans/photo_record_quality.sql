WITH base AS (
    SELECT row_number() OVER () AS rid, *,
           (latitude IS NULL OR latitude = '' OR longitude IS NULL OR longitude = '' OR user_tags IS NULL OR user_tags = '') AS no_geo
    FROM photos
),
parsed AS (
    SELECT *, CASE WHEN NOT no_geo THEN TRY_CAST(trim(latitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS lat,
              CASE WHEN NOT no_geo THEN TRY_CAST(trim(longitude, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS lon
    FROM base
),
placed AS (
    SELECT p.rid, min(b.country_id) AS any_box
    FROM parsed p JOIN country_boxes b
      ON b.min_lat <= p.lat AND p.lat <= b.max_lat AND b.min_lon <= p.lon AND p.lon <= b.max_lon
    GROUP BY p.rid
),
status AS (
    SELECT CASE
        WHEN no_geo THEN 'no_geotag'
        WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
        WHEN any_box IS NULL THEN 'no_country'
        WHEN strpos(regexp_replace(user_tags, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0 THEN 'bad_escape'
        WHEN len(CASE WHEN length(url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%'))) > 0 AND rtrim(url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')), ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')), ','), ',') END) = 0 THEN 'no_tag'
        ELSE 'ok' END AS status
    FROM parsed LEFT JOIN placed USING (rid)
)
SELECT status, CAST(count(*) AS BIGINT) AS records FROM status GROUP BY status
