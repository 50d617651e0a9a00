-- Every table's current snapshot.
heads AS (
    SELECT * FROM table_snapshots
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
)
