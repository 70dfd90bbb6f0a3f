WITH cleaned AS (
    SELECT path, line_no, line,
           string_split(trim(regexp_replace(line, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*$', ''), chr(1)||chr(2)||chr(3)||chr(4)||chr(5)||chr(6)||chr(7)||chr(8)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(14)||chr(15)||chr(16)||chr(17)||chr(18)||chr(19)||chr(20)||chr(21)||chr(22)||chr(23)||chr(24)||chr(25)||chr(26)||chr(27)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)), chr(9)) AS f
    FROM photo_lines
),
classified AS (
    SELECT *, CASE
        WHEN len(f) < 12 THEN 'short'
        WHEN coalesce(f[9], '') <> '' AND coalesce(f[11], '') <> '' AND coalesce(f[12], '') <> ''
             AND (TRY_CAST(trim(f[11], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) IS NULL OR TRY_CAST(trim(f[12], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) IS NULL)
            THEN 'bad_coordinate'
        END AS reason
    FROM cleaned
)
SELECT path, line_no, f[1] AS photo_id, f[2] AS user_nsid, f[3] AS user_nickname, f[4] AS date_taken, f[5] AS date_uploaded, f[6] AS capture_device, f[7] AS title, f[8] AS description, f[9] AS user_tags, f[10] AS machine_tags, f[11] AS longitude, f[12] AS latitude, f[13] AS accuracy, f[14] AS page_url, f[15] AS download_url, f[16] AS license_name, f[17] AS license_url, f[18] AS server_id, f[19] AS farm_id, f[20] AS secret, f[21] AS secret_original, f[22] AS extension_original, f[23] AS media_marker
FROM classified WHERE reason IS NULL
