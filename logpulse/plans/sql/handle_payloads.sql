SELECT topic, partition_id, msg_offset, msg_key, 'monitor' AS consumer,
       len([word FOR word IN words IF contains(word, '/')])::INTEGER AS pairs,
       [word[4:] FOR word IN words IF starts_with(word, 'os/')][1] AS os,
       [word[12:] FOR word IN words IF starts_with(word, 'appversion/')][1] AS app_version
FROM (
    SELECT *, string_split_regex(string_split(try(decode(payload)), '^^A')[11], '[ \t\r\n]') AS words
    FROM log_messages
)
WHERE words IS NOT NULL
