-- Preview records with their base title and branch.
SELECT id,
       split_part(title, ':', 1) AS base_title,
       substr(title, strpos(title, ':') + 1, length(title) - 10 - strpos(title, ':')) AS branch,
       updated_at
FROM registry
WHERE contains(title, ':') AND ends_with(title, ' (Preview)')
