WITH latest AS (
    SELECT * FROM offset_commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_id, kind)
), readers AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group, *
    FROM (
        SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high FROM log_messages GROUP BY ALL
    )
)
SELECT consumer_group, topic, partition_id,
       CASE WHEN c.committed_offset IS NULL THEN 'earliest'
            WHEN p.committed_offset IS NULL THEN 'consumed' ELSE 'processed' END AS basis,
       CASE basis WHEN 'earliest' THEN low WHEN 'consumed' THEN c.committed_offset
            ELSE p.committed_offset + 1 END AS wanted,
       least(greatest(wanted, low), high) AS start_offset
FROM readers
LEFT JOIN (FROM latest WHERE kind = 'consumed') c USING (consumer_group, topic, partition_id)
LEFT JOIN (FROM latest WHERE kind = 'processed') p USING (consumer_group, topic, partition_id)
