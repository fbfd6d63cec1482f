UNPIVOT (
    SELECT count(COLUMNS(* EXCLUDE listing_id)) < count(*) FROM {{labelled_predictors}}
) ON COLUMNS(*) INTO NAME column_name VALUE any_missing
