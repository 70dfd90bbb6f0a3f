WITH present AS (
    SELECT photo_id, url_decode(replace(regexp_replace(regexp_replace(replace(machine_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) AS dec FROM photos
    WHERE machine_tags IS NOT NULL AND machine_tags <> '' AND NOT (strpos(regexp_replace(machine_tags, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0)
),
items AS (SELECT photo_id, unnest(CASE WHEN length(dec) > 0 AND rtrim(dec, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(dec, ','), ',') END) AS item FROM present),
parsed AS (
    SELECT photo_id, substr(item, 1, strpos(item, ':') - 1) AS namespace,
           substr(item, strpos(item, ':') + 1) AS rest
    FROM items WHERE strpos(item, ':') > 0
)
SELECT namespace, substr(rest, 1, strpos(rest, '=') - 1) AS key,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT photo_id) AS BIGINT) AS photos
FROM parsed WHERE strpos(rest, '=') > 0 GROUP BY 1, 2
