SELECT file_name, count(*) AS documents, sum(octet_length(encode(document)))::BIGINT AS total_bytes, max(modified_at) AS modified_at
FROM ev_landed_docs GROUP BY file_name
