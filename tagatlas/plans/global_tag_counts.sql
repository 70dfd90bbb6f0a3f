WITH present AS (
    SELECT row_number() OVER () AS rid, photo_id, user_nsid, url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) AS dec
    FROM photos WHERE user_tags IS NOT NULL AND user_tags <> '' AND NOT (strpos(regexp_replace(user_tags, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0)
),
listed AS (SELECT rid, photo_id, user_nsid, CASE WHEN length(dec) > 0 AND rtrim(dec, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(dec, ','), ',') END AS tags FROM present),
photo_tags AS (
    SELECT rid, photo_id, user_nsid, unnest(range(1, len(tags) + 1)) AS tag_pos, unnest(tags) AS tag FROM listed
)
SELECT tag, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT photo_id) AS BIGINT) AS photos FROM photo_tags GROUP BY tag
