-- Preview records per branch with their oldest and newest update.
SELECT substr(title, strpos(title, ':') + 1, length(title) - 10 - strpos(title, ':')) AS branch,
       count(*) AS previews, min(updated_at) AS oldest_update, max(updated_at) AS newest_update
FROM registry
WHERE contains(title, ':') AND ends_with(title, ' (Preview)')
GROUP BY 1
