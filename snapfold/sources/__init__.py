"""Sources: landed snapshot files and state tables."""
