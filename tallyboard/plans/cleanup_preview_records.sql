-- Records left after removing previews of deleted branches.
SELECT id, title FROM registry r
WHERE NOT EXISTS (
  SELECT 1 FROM deploy_requests d
  WHERE d.kind = 'branch_deleted' AND d.branch <> ''
    AND ends_with(r.title, ':' || d.branch || ' (Preview)')
)
