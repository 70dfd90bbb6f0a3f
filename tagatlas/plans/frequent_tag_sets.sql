WITH RECURSIVE latest AS (
    SELECT DISTINCT photo_id, user_tags FROM (SELECT photo_id, user_tags, fetched_at FROM photos QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY photo_id))
),
baskets AS (
    SELECT photo_id, list_filter(list_distinct(string_split(url_decode(replace(regexp_replace(regexp_replace(replace(user_tags, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')), ',')), lambda t: t <> '') AS tags
    FROM latest WHERE user_tags IS NOT NULL AND user_tags <> '' AND NOT (strpos(regexp_replace(user_tags, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0)
),
tagged AS (SELECT * FROM baskets WHERE len(tags) > 0),
total AS (SELECT count(*) AS t, greatest(2, (count(*) + 99) // 100) AS least FROM tagged),
items AS (
    SELECT tag, list(photo_id) AS ids FROM (SELECT photo_id, unnest(tags) AS tag FROM tagged) GROUP BY tag
    HAVING count(*) >= (SELECT least FROM total)
),
sets(tags, last, ids) AS (
    SELECT [tag], tag, ids FROM items
    UNION ALL
    SELECT * FROM (
        SELECT list_append(s.tags, i.tag) AS tags, i.tag AS last, list_intersect(s.ids, i.ids) AS ids FROM sets s JOIN items i ON i.tag > s.last
    ) WHERE len(ids) >= (SELECT least FROM total)
)
SELECT array_to_string(tags, ',') AS tag_set, CAST(len(tags) AS INTEGER) AS size, len(ids) AS photos, len(ids) / t AS share
FROM sets, total WHERE len(tags) > 1
