(SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
FROM api_responses WHERE endpoint = '$1')
