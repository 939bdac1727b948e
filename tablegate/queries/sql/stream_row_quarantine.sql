SELECT upload_id, line_no, len(reasons) = 0 AS accepted, reasons FROM ({{_admitted_lines}})
