-- Every source file with its declaration runs removed.
SELECT path,
       regexp_replace(content, 'export const REQUIRED_DATABASES[^\n]*\n', '', 'g') AS content,
       regexp_matches(content, 'export const REQUIRED_DATABASES[^\n]*\n') AS changed
FROM component_files
