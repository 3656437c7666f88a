SELECT consumer_group, topic, partition_id, committed_offset, log_end,
       CASE WHEN log_end IS NULL THEN 0 ELSE log_end - committed_offset END AS lag
FROM offset_commits
LEFT JOIN (SELECT topic, partition_id, max(msg_offset) + 1 AS log_end FROM log_messages GROUP BY ALL)
    USING (topic, partition_id)
WHERE kind = 'consumed'
QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_id)
