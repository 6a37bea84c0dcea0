WITH dumps AS (SELECT file_path, json_extract(TRY_CAST(file_text AS JSON), '$[*]') AS items FROM index_dumps),
elements AS (SELECT file_path, generate_subscripts(items, 1) AS element_no, unnest(items) AS item FROM dumps),
documents AS (SELECT *, if(json_exists(item, '$._source'), json_extract(item, '$._source'), item) AS doc FROM elements)
SELECT
    file_path,
    element_no,
    CASE WHEN json_type(item, '$._id') = 'VARCHAR' THEN item ->> '$._id' END AS hit_id,
    TRY_CAST(regexp_extract(doc ->> '$.@timestamp', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS ts,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS doc_type,
    CASE WHEN json_type(doc, '$.src_ip') = 'VARCHAR' THEN doc ->> '$.src_ip' END AS src_ip,
    CASE WHEN json_type(doc, '$.dest_ip') = 'VARCHAR' THEN doc ->> '$.dest_ip' END AS dest_ip,
    TRY_CAST(regexp_extract(doc ->> '$.dest_port', '^-?[0-9]+$') AS INTEGER) AS dest_port
FROM documents
WHERE json_type(doc) = 'OBJECT'
