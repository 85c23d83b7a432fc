SELECT *, if(date <= cutoff_date, 'train', 'holdout') AS split_name
FROM (SELECT *, max(date) OVER () - 90 AS cutoff_date FROM model_features)
