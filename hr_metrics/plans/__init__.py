"""Jobs over a folder of tables, loads, the result store, scheduled refreshes and page jobs."""
