(SELECT * EXCLUDE (listed), unnest(range(len(listed))) AS position, unnest(listed) AS entry
FROM (SELECT * EXCLUDE (body, document), json_extract(document, '$[*]') AS listed
      FROM {{responses $1}}))
