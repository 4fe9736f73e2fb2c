"""Read-only analyses of the warehouse, the cell store and the run logs."""
