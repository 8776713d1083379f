"""Reading stored tables, landing files and API payloads; writing tables and exports."""
