-- Dashboards, aliases and declarations per data share url.
WITH parsed AS (
  SELECT regexp_extract(path, '^boards/(.+)/manifest\.json$', 1) AS folder,
         CASE WHEN json_valid(content) THEN content::JSON END AS j
  FROM manifest_files
),
checked AS (
  SELECT folder, j,
         CASE WHEN json_type(j, '$.requiredResources') = 'ARRAY'
              THEN CAST(json_extract(j, '$.requiredResources[*]') AS JSON[]) END AS entries
  FROM parsed
),
graded AS (
  SELECT folder, j, entries,
         CASE
           WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
           WHEN entries IS NULL OR len(entries) = 0 THEN 'no_resources'
           WHEN NOT list_bool_and(list_transform(entries, lambda e:
                  json_type(e) = 'OBJECT'
                  AND coalesce(json_type(e, '$.url'), 'NULL') <> 'NULL'
                  AND coalesce(json_type(e, '$.alias'), 'NULL') <> 'NULL')) THEN 'bad_resource'
           WHEN coalesce(json_type(j, '$.title'), '') <> 'VARCHAR' THEN 'no_title'
         END AS error
  FROM checked
),
manifests AS (
  SELECT folder, error IS NULL AS is_valid, error,
         CASE WHEN error IS NULL THEN json_extract_string(j, '$.title') END AS title,
         CASE WHEN error IS NULL THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN error IS NULL THEN list_transform(entries, lambda e:
                {'url': json_extract_string(e, '$.url'), 'alias': json_extract_string(e, '$.alias')}) END
           AS resources
  FROM graded
),
res AS (
  SELECT folder, r.url AS url, r.alias AS alias
  FROM (SELECT folder, unnest(resources) AS r FROM manifests WHERE is_valid)
)
SELECT url, count(DISTINCT folder) AS dashboards, count(DISTINCT alias) AS aliases, count(*) AS declarations
FROM res GROUP BY url ORDER BY dashboards DESC, url
