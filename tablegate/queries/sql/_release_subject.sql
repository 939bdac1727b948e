SELECT 0 AS upload_id, *, lat AS y, lon AS x FROM facilities
