SELECT * FROM {{unscaled_vectors}} WHERE list_count(features) = 10
