SELECT a.log_partition, a.log_offset, b.log_partition AS other_partition, b.log_offset AS other_offset,
    truck_id, event_second, a.distance_covered, b.engine_speed
FROM punctual_messages a JOIN punctual_messages b USING (truck_id, event_second)
WHERE a.engine_speed > 80 OR isnan(a.engine_speed)
