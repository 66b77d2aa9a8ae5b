-- Registry records per owner, split into main and preview records.
SELECT owner, count(*) AS records,
       count(*) FILTER (WHERE NOT (contains(title, ':') AND ends_with(title, ' (Preview)'))) AS main_records,
       count(*) FILTER (WHERE contains(title, ':') AND ends_with(title, ' (Preview)')) AS preview_records,
       max(updated_at) AS last_updated_at
FROM registry GROUP BY owner
