SELECT file_name, line_no, defect AS reason, text AS line_text
FROM lines
WHERE NOT readable OR (stage_no IN (4, 5) AND defect IS NOT NULL)
