-- Per folder F with boards/F/F.tsx: the component without declaration runs.
SELECT split_part(path, '/', 2) AS folder,
       regexp_replace(content, 'export const REQUIRED_DATABASES[^\n]*\n', '', 'g') AS content,
       CAST(len(regexp_extract_all(content, 'export const REQUIRED_DATABASES[^\n]*\n')) AS INTEGER) AS removed
FROM component_files
WHERE regexp_full_match(path, 'boards/[^/]+/[^/]+[.]tsx')
  AND split_part(path, '/', 3) = split_part(path, '/', 2) || '.tsx'
