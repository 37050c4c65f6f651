(SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
FROM stream_messages WHERE channel = '$1')
