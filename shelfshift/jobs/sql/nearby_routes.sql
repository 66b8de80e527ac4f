SELECT * FROM {route_matrices} WHERE from_store_id != to_store_id AND distance_km <= 100
