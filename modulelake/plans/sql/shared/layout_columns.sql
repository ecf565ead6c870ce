-- The expected columns of each table. '#' marks an int column and '?' an optional one.
WITH layouts(mtype, table_position, table_name, table_required, specs, key) AS (VALUES
    ('bible', 1, 'info', true, 'name value', 'name'),
    ('bible', 2, 'books', true,
        'book_number# book_color short_name long_name sorting_order#?', 'book_number'),
    ('bible', 3, 'books_all', false,
        'book_number# book_color short_name title? long_name is_present# sorting_order#?',
        'book_number'),
    ('bible', 4, 'verses', true, 'book_number# chapter# verse# text', 'book_number chapter verse'),
    ('bible', 5, 'introductions', false, 'book_number# introduction', 'book_number'),
    ('bible', 6, 'stories', false, 'book_number# chapter# verse# order_if_several#? title?',
        'book_number chapter verse order_if_several'),
    ('bible', 7, 'morphology_indications', false, 'indication applicable_to language meaning',
        'indication applicable_to language'),
    ('dictionary', 1, 'info', false, 'name value', 'name'),
    ('dictionary', 2, 'content_fragments', false, 'id fragment', 'id'),
    ('dictionary', 3, 'dictionary', false,
        'topic definition short_definition? lexeme? transliteration? pronunciation?', 'topic'),
    ('dictionary', 4, 'morphology_indications', false, 'indication applicable_to meaning',
        'indication applicable_to'),
    ('dictionary', 5, 'morphology_topics', false, 'indication topic', 'indication topic'),
    ('dictionary', 6, 'cognate_strong_numbers', false, 'group_id# strong_number',
        'group_id strong_number'),
    ('dictionary', 7, 'words', false,
        'variation standard_form book_number#? chapter_number#? verse_number#?', ''),
    ('dictionary', 8, 'words_processing', false, 'type input output', 'type input')
)
SELECT mtype, table_position, table_name, table_required, column_position,
    rtrim(spec, '#?') AS column_name,
    contains(spec, '#') AS is_int,
    NOT contains(spec, '?') AS required,
    list_position(string_split(key, ' '), rtrim(spec, '#?')) AS key_position
FROM layouts, unnest(string_split(specs, ' ')) WITH ORDINALITY AS columns(spec, column_position)
