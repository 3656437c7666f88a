-- uses: consumed
SELECT *, (
    SELECT count(DISTINCT msg_offset) FROM log_messages m
    WHERE m.topic = r.topic AND m.partition_id = r.partition_id AND msg_offset >= to_offset AND msg_offset < from_offset
) AS replayed_messages
FROM (
    SELECT commit_id, consumer_group, topic, partition_id,
           lag(committed_offset) OVER reader AS from_offset, committed_offset AS to_offset
    FROM consumed
    WINDOW reader AS (PARTITION BY consumer_group, topic, partition_id ORDER BY commit_id)
    QUALIFY to_offset < from_offset
) r
