-- Batches that come in the order received get the same answers as one batch of everything.
{{notification_ingest}}
