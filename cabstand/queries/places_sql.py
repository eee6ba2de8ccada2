"""DuckDB SQL for the grid queries. Clustering queries are tested against a brute-force reference."""

from cabstand.queries.inputs_sql import trip_stage_ctes

_GRID_CELL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, floor({side}_latitude * 1000)::BIGINT AS cell_y,
        floor({side}_longitude * 1000)::BIGINT AS cell_x,
        count(*) AS trip_count, avg(trip_duration) AS mean_seconds
    FROM studied GROUP BY ALL""" for side in ("pickup", "dropoff")
)

LOCATION_DENSITY_GRID = f"WITH {trip_stage_ctes('trips')} {_GRID_CELL_COUNTS}"

DENSE_PICKUP_AREAS = f"""WITH RECURSIVE {trip_stage_ctes("trips")},
cells AS (FROM ({_GRID_CELL_COUNTS}) WHERE side = 'pickup'),
dense AS (
    SELECT [cell_y, cell_x] AS cell, trip_count FROM cells
    WHERE trip_count > (SELECT avg(trip_count) FROM cells)
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense AS a, range(-1, 2) AS north(dy), range(-1, 2) AS east(dx), dense AS b
    WHERE b.cell = [a.cell[1] + dy, a.cell[2] + dx]
),
reached(origin, cell) AS (
    (SELECT cell, cell FROM touching GROUP BY cell HAVING min(other) = cell)
    UNION SELECT origin, other FROM reached JOIN touching USING (cell)
),
areas AS (SELECT cell, min(origin) AS area FROM reached GROUP BY cell)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, trip_count, area[1] AS area_y, area[2] AS area_x,
    count(*) OVER (PARTITION BY area) AS area_cells,
    (sum(trip_count) OVER (PARTITION BY area))::BIGINT AS area_trips
FROM dense JOIN areas USING (cell)
"""
