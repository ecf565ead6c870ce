-- The named modules without any fault, all keys checked.
-- uses: named_modules, module_faults
SELECT * FROM named_modules ANTI JOIN module_faults USING (module, mtype)
