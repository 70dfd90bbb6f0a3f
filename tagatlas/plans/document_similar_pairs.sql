WITH pieces AS (
    SELECT path, line_no, CASE WHEN length(line) > 0 AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM text_lines
),
raw AS (
    SELECT path, line_no, unnest(range(1, len(p) + 1)) AS pos, unnest(p) AS piece FROM pieces
),
tokens AS (
    SELECT path, line_no, CAST(pos AS INTEGER) AS pos,
           trim(regexp_replace(piece, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*$', ''), chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)) AS word
    FROM raw
),
per_doc AS (SELECT path, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY 1, 2),
doc_tokens AS (SELECT path, sum(n) AS t FROM per_doc GROUP BY 1),
dfreq AS (SELECT word, count(*) AS docs FROM per_doc GROUP BY 1),
d AS (SELECT count(DISTINCT path) AS D FROM text_lines),
scored AS (
    SELECT p.path, p.word, (p.n / t.t) * ln(d.D / f.docs) AS score
    FROM per_doc p JOIN doc_tokens t USING (path) JOIN dfreq f USING (word), d
),
lengths AS (SELECT path, sqrt(sum(score * score)) AS length FROM scored GROUP BY path)
SELECT a.path AS path_a, b.path AS path_b, sum(a.score * b.score) / any_value(la.length * lb.length) AS similarity
FROM scored a JOIN scored b ON a.word = b.word AND a.path < b.path JOIN lengths la ON la.path = a.path JOIN lengths lb ON lb.path = b.path
WHERE a.score > 0 AND b.score > 0
GROUP BY a.path, b.path
ORDER BY round(similarity, 9) DESC, path_a, path_b
LIMIT 100
