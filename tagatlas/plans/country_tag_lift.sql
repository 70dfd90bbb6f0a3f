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
decoded AS (
    SELECT *, url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) AS dec FROM located WHERE NOT (strpos(regexp_replace(user_tags, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0)
),
located_tags AS (
    SELECT rid, photo_id, country, user_nsid, date_uploaded, unnest(CASE WHEN length(dec) > 0 AND rtrim(dec, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(dec, ','), ',') END) AS tag FROM decoded
),
tag_counts AS (
    SELECT country, tag, count(*) AS n FROM located_tags GROUP BY country, tag
),
pc AS (SELECT country, sum(n) AS country_n FROM tag_counts GROUP BY country),
pt AS (SELECT tag, sum(n) AS tag_n FROM tag_counts GROUP BY tag),
tot AS (SELECT sum(n) AS total_n FROM tag_counts),
lifted AS (
    SELECT c.country, c.tag, c.n, (c.n / pc.country_n) / (pt.tag_n / tot.total_n) AS lift
    FROM tag_counts c JOIN pc USING (country) JOIN pt USING (tag), tot
    WHERE c.n >= 5
)
SELECT country, tag, CAST(n AS BIGINT) AS n, lift, CAST(r AS INTEGER) AS tag_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY lift DESC, n DESC, tag) AS r FROM lifted
) WHERE r <= 5
