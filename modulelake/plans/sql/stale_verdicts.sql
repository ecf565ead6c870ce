-- The attached modules whose saved verdict differs from a fresh one.
-- uses: module_verdicts
SELECT module, fresh.mtype,
    CASE WHEN fresh.valid = saved.valid THEN 'reworded' WHEN fresh.valid THEN 'admitted'
        ELSE 'rejected'
    END AS change,
    saved.validation_error AS saved_error, fresh.validation_error
FROM module_verdicts AS fresh JOIN modules_status AS saved USING (module)
WHERE fresh.valid <> saved.valid OR fresh.validation_error IS DISTINCT FROM saved.validation_error
