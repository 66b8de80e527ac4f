SELECT a.store_id AS from_store_id, b.store_id AS to_store_id,
       IF(a.store_id = b.store_id, 0, 2 * 6371 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_km,
       IF(a.store_id = b.store_id, NULL, 2000 * distance_km * IF(a.city = b.city, 1.0, 1.2)
           * CASE WHEN distance_km < 100 THEN 1.2 WHEN distance_km < 500 THEN 1.0 ELSE 0.5 END) AS cost_per_unit
FROM stores a, stores b
