-- Every row of each landing file's first delivery.
SELECT d.* FROM line_drops d
JOIN (SELECT drop_file, MIN(arrived_at) AS first_arrival FROM line_drops GROUP BY 1) f
  ON d.drop_file = f.drop_file AND d.arrived_at = f.first_arrival
