-- Every line with the prefix 'word+'.
SELECT seq, 'word+' || value AS value FROM word_lines
