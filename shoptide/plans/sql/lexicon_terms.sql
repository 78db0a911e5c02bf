SELECT DISTINCT lexicon, regexp_replace(term, '^\s+|\s+$', '', 'g') AS term FROM lexicons
WHERE regexp_replace(term, '^\s+|\s+$', '', 'g') <> ''
