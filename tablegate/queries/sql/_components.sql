-- The lowest id that each id in `links` (id_a, id_b) can reach.
WITH RECURSIVE arcs AS (
    SELECT id_a, id_b FROM links UNION SELECT id_b, id_a FROM links
), reach(id, root) AS (
    SELECT id_a, id_a FROM arcs
    UNION
    SELECT id_b, root FROM reach JOIN arcs ON id_a = id WHERE root < id_b
)
SELECT id, min(root) AS root FROM reach GROUP BY id
