-- The surpluses and shortfalls that rebalancing_plan matches.
SELECT system_id, station_id, latitude, longitude, bikes - capacity // 2 AS balance
FROM located WHERE capacity > 0 AND bikes IS NOT NULL
