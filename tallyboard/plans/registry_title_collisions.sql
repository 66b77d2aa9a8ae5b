-- Titles held by more than one record.
SELECT title, count(*) AS n_records, list_sort(list(id)) AS ids
FROM registry GROUP BY title HAVING count(*) > 1
