-- Per component and table reference: the share its manifest gives for the alias.
WITH refs AS (
  SELECT split_part(path, '/', 2) AS folder,
         unnest(regexp_extract_all(
           regexp_replace(content, 'export const REQUIRED_DATABASES[^\n]*\n', '', 'g'),
           '"[^"\n]+"\."[^"\n]+"\."[^"\n]+"')) AS ref
  FROM component_files
  WHERE regexp_full_match(path, 'boards/[^/]+/[^/]+[.]tsx')
    AND split_part(path, '/', 3) = split_part(path, '/', 2) || '.tsx'
),
counted AS (
  SELECT folder, string_split(ref[2:-2], '"."') AS names, count(*) AS n_references
  FROM refs GROUP BY ALL
),
parsed AS (
  SELECT regexp_extract(path, '^boards/(.+)/manifest\.json$', 1) AS folder,
         CASE WHEN json_valid(content) THEN content::JSON END AS j
  FROM manifest_files
),
entries AS (
  SELECT folder, unnest(CAST(json_extract(j, '$.requiredResources[*]') AS JSON[])) AS e,
         unnest(range(CAST(json_array_length(j, '$.requiredResources') AS BIGINT))) AS pos
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.requiredResources') = 'ARRAY'
),
declared AS (
  SELECT folder, json_extract_string(e, '$.alias') AS alias, arg_min(json_extract_string(e, '$.url'), pos) AS url
  FROM entries
  WHERE json_type(e, '$.alias') = 'VARCHAR' AND json_type(e, '$.url') = 'VARCHAR'
  GROUP BY ALL
)
SELECT c.folder, names[1] AS alias, names[2] AS schema_name, names[3] AS table_name, d.url, n_references
FROM counted c LEFT JOIN declared d ON d.folder = c.folder AND d.alias = names[1]
