-- The verdicts of the attached dictionaries.
-- uses: module_verdicts
SELECT module, valid, validation_error FROM module_verdicts WHERE mtype = 'dictionary'
