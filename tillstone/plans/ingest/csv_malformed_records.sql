SELECT file_id, line_no, source_object, problem, raw_line FROM delivered_records WHERE problem IS NOT NULL
