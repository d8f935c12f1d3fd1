-- The raw lines read back from text files: the same (file_name, value) pairs.
SELECT file_name, value FROM behavior_lines
