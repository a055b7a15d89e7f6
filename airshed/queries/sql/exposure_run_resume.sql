SELECT *, if(stage_no <= 7, 1, 2) AS built_in_attempt FROM exposure_full_run
