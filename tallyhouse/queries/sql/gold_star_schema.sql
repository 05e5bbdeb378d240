SELECT entity, build_order, count(content) AS rows_written, partitioned_by
FROM {{star_entities}} LEFT JOIN {{star_rows}} USING (entity)
GROUP BY ALL
