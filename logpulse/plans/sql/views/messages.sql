-- Messages with their key and payload as text. Invalid UTF-8 is cut into sequences, and each broken one is replaced.
SELECT topic, partition_id, msg_offset, make_timestamp(epoch_us(received_at)) AS received_at, msg_key, payload,
       texts[1] AS host, texts[2] AS line
FROM (
    SELECT *, [
        coalesce(try(decode(bytes)), array_to_string([
            coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..')
        ], ''))
        FOR bytes IN [msg_key, payload]
    ] AS texts
    FROM log_messages
)
