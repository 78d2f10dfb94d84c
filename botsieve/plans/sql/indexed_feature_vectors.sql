-- Five flag indexes and the nine numbers.
SELECT id, split, label,
       list_concat([coalesce(places[i], sizes[i])::DOUBLE FOR i IN range(1, 6)], numbers) AS features
FROM ${indexed_flags}
