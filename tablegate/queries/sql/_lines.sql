-- Each delivered line once, with its coordinates also as numbers.
SELECT DISTINCT *, {{number lat}} AS y, {{number lon}} AS x FROM upload_rows
