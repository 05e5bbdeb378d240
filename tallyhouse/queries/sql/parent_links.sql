-- Each normalised name of the crosswalk with the parent that its last complete entry gives.
SELECT name, arg_max(parent, entry_id) AS parent
FROM (SELECT entry_id, {{normalized_company}} AS name FROM manufacturer_crosswalk)
JOIN (
    SELECT entry_id, {{normalized_company}} AS parent
    FROM (SELECT entry_id, parent_name AS manufacturer_name FROM manufacturer_crosswalk)
) USING (entry_id)
WHERE name IS NOT NULL AND parent IS NOT NULL
GROUP BY name
