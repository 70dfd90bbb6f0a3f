SELECT user_nsid, CAST(photos AS BIGINT) AS photos, CAST(records AS BIGINT) AS records, CAST(r AS INTEGER) AS user_rank FROM (
    SELECT user_nsid, count(DISTINCT photo_id) AS photos, count(*) AS records,
           row_number() OVER (ORDER BY count(DISTINCT photo_id) DESC, user_nsid) AS r
    FROM photos GROUP BY user_nsid
) WHERE r <= 10
