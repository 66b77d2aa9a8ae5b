-- Per incoming deploy title: targets giving it, records holding it, action.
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
components AS (
  SELECT split_part(path, '/', 2) AS folder,
         regexp_replace(content, 'export const REQUIRED_DATABASES[^\n]*\n', '', 'g') AS content
  FROM component_files
  WHERE regexp_full_match(path, 'boards/[^/]+/[^/]+[.]tsx')
    AND split_part(path, '/', 3) = split_part(path, '/', 2) || '.tsx'
),
targets AS (
  SELECT folder, NULLIF(branch, '') AS branch, count(*) AS requests
  FROM deploy_requests WHERE kind = 'deploy' GROUP BY 1, 2
),
joined AS (
  SELECT t.folder, t.branch, t.requests, coalesce(m.is_valid, false) AS valid,
         coalesce(m.is_valid, false) AND c.folder IS NOT NULL AS publishable,
         m.title, m.description, m.resources, c.content
  FROM targets t
  LEFT JOIN manifests m ON m.folder = t.folder
  LEFT JOIN components c ON c.folder = t.folder
),
titled AS (
  SELECT *, CASE WHEN publishable THEN
                 CASE WHEN branch IS NOT NULL THEN title || ':' || branch || ' (Preview)' ELSE title END
            END AS deploy_title
  FROM joined
),
incoming AS (SELECT deploy_title, count(*) AS n_incoming FROM titled WHERE publishable GROUP BY 1),
held AS (SELECT title AS deploy_title, count(*) AS n_matches, min(id) AS record_id FROM registry GROUP BY 1),
outcomes AS (
  SELECT t.folder, t.branch, t.requests, t.deploy_title, t.description, t.resources, t.content,
         i.n_incoming,
         CASE WHEN t.publishable THEN coalesce(h.n_matches, 0) END AS n_matches,
         h.record_id,
         CASE WHEN NOT t.valid THEN 'invalid_manifest'
              WHEN NOT t.publishable THEN 'missing_component'
              WHEN i.n_incoming > 1 OR coalesce(h.n_matches, 0) > 1 THEN 'conflict'
              WHEN coalesce(h.n_matches, 0) = 1 THEN 'update'
              ELSE 'create' END AS action
  FROM titled t
  LEFT JOIN incoming i ON i.deploy_title = t.deploy_title
  LEFT JOIN held h ON h.deploy_title = t.deploy_title
)
SELECT deploy_title AS title, count(*) AS n_incoming, any_value(n_matches) AS n_matches,
       CASE WHEN count(*) = 1 AND any_value(n_matches) = 0 THEN 'create'
            WHEN count(*) = 1 AND any_value(n_matches) = 1 THEN 'update'
            ELSE 'conflict' END AS action
FROM outcomes WHERE deploy_title IS NOT NULL GROUP BY 1
