-- The registry listing as exported.
SELECT id, title, description, api_version FROM registry
