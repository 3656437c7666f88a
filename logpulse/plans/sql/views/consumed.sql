SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
FROM offset_commits WHERE kind = 'consumed' AND committed_offset IS NOT NULL
