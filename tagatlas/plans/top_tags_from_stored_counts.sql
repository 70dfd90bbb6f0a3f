WITH merged AS (
    SELECT country, tag, sum(n) AS n FROM (SELECT DISTINCT batch_id, country, tag, n FROM tag_count_batches) GROUP BY country, tag
)
SELECT country, tag, CAST(n AS BIGINT) AS n, CAST(r AS INTEGER) AS tag_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS r FROM merged
) WHERE r <= 5
