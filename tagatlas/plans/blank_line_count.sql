SELECT CAST(count(*) FILTER (WHERE length(line) = 0) AS BIGINT) AS missing_lines FROM text_lines
