-- The scan files whose path contains each annotation's series id. For small tables only.
SELECT nodule_id, min(path) AS path, count(path) AS n_files,
       count(path) > 0
           AND bool_and(isfinite(coord_x) AND isfinite(coord_y) AND isfinite(coord_z) AND isfinite(diameter_mm)) IS TRUE AS kept
FROM nodule_annotations LEFT JOIN scan_files ON seriesuid != '' AND contains(path, seriesuid)
GROUP BY nodule_id
