SELECT row_id, len({{items services}})::INTEGER AS n_services, len({{items service_abbrs}})::INTEGER AS n_abbrs,
    abs(n_services - n_abbrs) = 1 AS within_tolerance
FROM facilities WHERE n_services != n_abbrs
