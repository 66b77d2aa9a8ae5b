-- Whole registry records as exported.
SELECT id, title, description, content, api_version FROM registry
