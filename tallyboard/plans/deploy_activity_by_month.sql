-- Deploy requests, main and preview deploys, deletions and folders per month.
SELECT strftime(requested_at, '%Y-%m') AS month,
       count(*) FILTER (WHERE kind = 'deploy') AS deploys,
       count(*) FILTER (WHERE kind = 'deploy' AND coalesce(branch, '') = '') AS main_deploys,
       count(*) FILTER (WHERE kind = 'deploy' AND coalesce(branch, '') <> '') AS preview_deploys,
       count(*) FILTER (WHERE kind = 'branch_deleted') AS branch_deletions,
       count(DISTINCT folder) FILTER (WHERE kind = 'deploy') AS folders
FROM deploy_requests
GROUP BY 1 ORDER BY 1
