SELECT * FROM (VALUES
    (1, 'Current forecast'),
    (2, 'Older activity — treat with caution'),
    (3, 'No forecast available')
) AS statuses(priority, forecast_status)
