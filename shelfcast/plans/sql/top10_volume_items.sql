SELECT row_number() OVER (ORDER BY total_demand_kg DESC, item_code)::INTEGER AS volume_rank, item_code, total_demand_kg,
       (SELECT count(*) FROM holdout_days h WHERE h.item_code = v.item_code) AS holdout_rows
FROM item_volumes v QUALIFY volume_rank <= 10
