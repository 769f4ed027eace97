"""Writers for zones, warehouse tables and exports. All writes are idempotent."""
