WITH runs AS (FROM transform_runs), {{run_edges}}
SELECT * FROM edges
