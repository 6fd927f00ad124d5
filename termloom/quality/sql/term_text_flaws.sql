SELECT * FROM (
    SELECT source_table, id, term, unnest([
        if(coalesce(term, '') = '', 'missing', NULL),
        if(regexp_matches(term, '^ | $'), 'padded', NULL),
        if(contains(term, '  '), 'double_space', NULL),
        if(contains(term, chr(160)), 'no_break_space', NULL),
        if(regexp_matches(term, '[\x{300}-\x{36F}]'), 'combining_mark', NULL),
        if(len(string_split(term, '"')) % 2 = 0, 'odd_quotes', NULL),
        if(len(string_split(term, '(')) <> len(string_split(term, ')')), 'brackets', NULL)]) AS flaw
    FROM live_text)
WHERE flaw IS NOT NULL
