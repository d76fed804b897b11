"""Reading raw tables and files, and writing tables, snapshots and exports."""
