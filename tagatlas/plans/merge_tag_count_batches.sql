SELECT country, tag, CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS batches
FROM (SELECT DISTINCT batch_id, country, tag, n FROM tag_count_batches) GROUP BY country, tag
