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
dated AS (SELECT country, tag, CASE WHEN regexp_full_match(date_uploaded, '[+-]?[0-9]+') THEN to_timestamp(CAST(date_uploaded AS BIGINT)) END AS uploaded FROM located_tags),
yearly AS (
    SELECT country, CAST(year(uploaded AT TIME ZONE 'UTC') AS INTEGER) AS year, tag, count(*) AS n
    FROM dated WHERE uploaded IS NOT NULL GROUP BY 1, 2, 3
),
shifted AS (SELECT country, tag, year + 1 AS year, n AS prev_n FROM yearly),
last_year AS (SELECT country, max(year) AS last FROM yearly GROUP BY country),
changes AS (
    SELECT coalesce(y.country, s.country) AS country, coalesce(y.tag, s.tag) AS tag, coalesce(y.year, s.year) AS year,
           coalesce(y.n, 0) AS n, coalesce(s.prev_n, 0) AS prev_n
    FROM yearly y FULL OUTER JOIN shifted s ON y.country = s.country AND y.tag = s.tag AND y.year = s.year
)
SELECT c.country, c.tag, c.year, CAST(c.n AS BIGINT) AS n, CAST(c.prev_n AS BIGINT) AS prev_n,
       CAST(c.n - c.prev_n AS BIGINT) AS change, CAST(r AS INTEGER) AS change_rank
FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.country ORDER BY abs(c.n - c.prev_n) DESC, c.n - c.prev_n DESC, c.year, c.tag) AS r
    FROM changes c JOIN last_year l ON c.country = l.country WHERE c.year <= l.last
) c WHERE r <= 5
