-- uses: siem_normalize_stream
WITH worded AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(description, '[\pL\p{Nd}_]+')] AS words
    FROM siem_normalize_stream
)
SELECT * EXCLUDE (tags, raw, received_at, words),
    array_to_string([word FOR word IN ['refusé', 'shell'] IF word IN words], ',') AS matched_words
FROM worded WHERE matched_words <> ''
