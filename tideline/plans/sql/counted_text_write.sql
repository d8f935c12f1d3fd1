-- Lines written: one per word line.
SELECT count(*) AS lines FROM word_lines
