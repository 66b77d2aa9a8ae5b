-- One row per required resource of each record.
SELECT id, CAST(pos AS INTEGER) AS position, r.url AS url, r.alias AS alias
FROM (SELECT id, unnest(required_resources) AS r,
             unnest(generate_series(1, len(required_resources))) AS pos
      FROM registry WHERE len(required_resources) > 0)
