WITH latest AS (
    SELECT DISTINCT photo_id, user_nsid, user_nickname, title, license_name, license_url, page_url FROM (
        SELECT * FROM photos QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY photo_id)
    )
),
stated AS (
    SELECT photo_id, coalesce(nullif(CASE WHEN user_nickname <> '' AND NOT (strpos(regexp_replace(user_nickname, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0) THEN url_decode(replace(regexp_replace(regexp_replace(replace(user_nickname, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) END, ''), user_nsid) AS author, nullif(CASE WHEN title <> '' AND NOT (strpos(regexp_replace(title, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0) THEN url_decode(replace(regexp_replace(regexp_replace(replace(title, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) END, '') AS title,
           nullif(CASE WHEN license_name <> '' AND NOT (strpos(regexp_replace(license_name, '%[0-9A-Fa-f]{2}', '', 'g'), '%') > 0) THEN url_decode(replace(regexp_replace(regexp_replace(replace(license_name, '+', ' '), '%([Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f])%([89ABab][0-9A-Fa-f])', chr(1) || '\1' || chr(1) || '\2', 'g'), '%[89A-Fa-f][0-9A-Fa-f]', '%EF%BF%BD', 'g'), chr(1), '%')) END, '') AS license_name, license_url, page_url
    FROM latest
)
SELECT * FROM stated WHERE license_name IS NOT NULL AND license_url <> '' AND page_url <> ''
