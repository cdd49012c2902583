WITH RECURSIVE dense AS (
    SELECT floor((longitude * 1000000)::BIGINT / 5000)::BIGINT AS cell_x,
        floor((latitude * 1000000)::BIGINT / 5000)::BIGINT AS cell_y, count(*) AS crimes
    FROM raw_crimes
    WHERE crime_id IS NOT NULL AND abs(longitude) + abs(latitude) > 0
    GROUP BY cell_x, cell_y
    QUALIFY count(*) * count(*) OVER () >= sum(count(*)) OVER ()
), reached AS (
    SELECT cell_x, cell_y, cell_x AS x, cell_y AS y, crimes FROM dense
    UNION
    SELECT reached.cell_x, reached.cell_y, dense.cell_x, dense.cell_y, dense.crimes
    FROM reached, generate_series(-1, 1) AS across(dx), generate_series(-1, 1) AS along(dy), dense
    WHERE dense.cell_x = x + dx AND dense.cell_y = y + dy
)
SELECT cell_x, cell_y, dense.crimes, min([x, y])[1] AS hotspot_x, min([x, y])[2] AS hotspot_y,
    count(*) AS hotspot_cells, sum(reached.crimes)::BIGINT AS hotspot_crimes
FROM dense JOIN reached USING (cell_x, cell_y)
GROUP BY ALL
