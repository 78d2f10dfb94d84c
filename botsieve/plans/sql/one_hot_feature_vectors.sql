-- Five one-hot blocks and the nine numbers.
SELECT id, split,
       list_concat(
           flatten([[(slot = coalesce(places[i], sizes[i]))::DOUBLE FOR slot IN range(sizes[i] + 1)]
                    FOR i IN range(1, 6)]),
           numbers) AS features
FROM ${indexed_flags}
