-- Preview records whose branch no deploy event names.
WITH inv AS (
  SELECT id, split_part(title, ':', 1) AS base_title,
         substr(title, strpos(title, ':') + 1, length(title) - 10 - strpos(title, ':')) AS branch
  FROM registry
  WHERE contains(title, ':') AND ends_with(title, ' (Preview)')
)
SELECT id, base_title, branch FROM inv
WHERE branch NOT IN (SELECT branch FROM deploy_requests WHERE branch IS NOT NULL AND branch <> '')
