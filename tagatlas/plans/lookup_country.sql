SELECT c.country, b.country_id, b.min_lon, b.min_lat, b.max_lon, b.max_lat, b.centre_lon, b.centre_lat
FROM (SELECT DISTINCT country FROM tag_count_batches) c LEFT JOIN country_boxes b ON c.country = b.country
