-- Lines that contain 'had' and no line terminator.
SELECT seq, feed, value FROM word_lines
WHERE contains(value, 'had') AND NOT regexp_matches(value, '[\n\r\x{85}\x{2028}\x{2029}]')
