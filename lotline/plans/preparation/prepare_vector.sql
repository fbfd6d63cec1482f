WITH targets AS (SELECT * FROM {{split_weighted}} JOIN {{labelled_predictors}} USING (listing_id)),
training AS (SELECT * FROM targets WHERE split = 'train')
SELECT * FROM {{standard_scaled}}
