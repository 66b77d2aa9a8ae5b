-- Repeated deploys collapsed per folder and branch.
SELECT folder, CASE WHEN branch = '' THEN NULL ELSE branch END AS branch,
       max(request_id) AS last_request_id,
       arg_max_null(commit_sha, request_id) AS last_commit,
       max(requested_at) AS last_requested_at,
       count(*) AS requests
FROM deploy_requests WHERE kind = 'deploy'
GROUP BY 1, 2
