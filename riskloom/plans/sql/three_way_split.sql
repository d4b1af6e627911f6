-- Every response's hash bucket and split.
WITH $responses
SELECT response_id, bucket, split FROM responses
