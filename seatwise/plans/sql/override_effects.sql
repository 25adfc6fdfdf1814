-- The applied hand-set targets.
-- uses: target_headway
SELECT * EXCLUDE (overridden), target_freq_route - computed_target AS difference FROM target_headway WHERE overridden
