-- Each archived file, decoded. A Latin-1 byte is the code point of its character.
SELECT
    file_id, feed, file_name, file_bytes,
    CASE WHEN starts_with(feed, 'complaints')
        THEN coalesce(array_to_string(
            [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''
        ), '')
        ELSE decode(file_bytes)
    END AS content,
    string_split_regex(content, '\r?\n') AS lines
FROM source_files
