-- Every record of every notification; a body without records counts as one invalid record.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.Records[*]') END AS records FROM notifications
), numbered AS (
    SELECT *, unnest(range(greatest(coalesce(len(records), 0), 1))) AS position FROM bodies
), named AS (
    SELECT notification_id, received_at, position,
           records[position + 1] ->> '$.s3.bucket.name' AS bucket,
           records[position + 1] ->> '$.s3.object.key' AS key,
           records[position + 1] ->> '$.s3.object.sequencer' AS sequencer
    FROM numbered
), judged AS (
    SELECT *, coalesce(bucket <> '' AND regexp_full_match(key, '([^%]|%[0-9A-Fa-f]{2})+'), false) AS valid FROM named
)
SELECT notification_id, received_at, CAST(position AS INTEGER) AS position, valid,
       CASE WHEN valid THEN bucket END AS bucket,
       CASE WHEN valid THEN url_decode(replace(key, '+', ' ')) END AS object_key,
       CASE WHEN valid THEN coalesce(sequencer, '') END AS sequencer
FROM judged
