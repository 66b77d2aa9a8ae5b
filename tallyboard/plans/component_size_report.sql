-- Per component: bytes before and after declaration runs are removed, and its queries.
WITH components AS (
  SELECT split_part(path, '/', 2) AS folder, content,
         regexp_replace(content, 'export const REQUIRED_DATABASES[^\n]*\n', '', 'g') AS stripped
  FROM component_files
  WHERE regexp_full_match(path, 'boards/[^/]+/[^/]+[.]tsx')
    AND split_part(path, '/', 3) = split_part(path, '/', 2) || '.tsx'
)
SELECT folder, octet_length(encode(content)) AS bytes_before, octet_length(encode(stripped)) AS bytes_after,
       CAST(len(string_split(stripped, 'useQuery(')) - 1 AS BIGINT) AS queries
FROM components
