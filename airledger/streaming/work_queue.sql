SELECT DISTINCT bucket, object_key, sequencer, 's3://' || bucket || '/' || object_key AS uri
FROM ({{event_records}}) WHERE valid
