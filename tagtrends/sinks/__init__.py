"""Writers: GeoJSON, CSV lines, JSON snapshots, partitioned tables, publication."""
