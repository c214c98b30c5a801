"""Jobs that write data: imports, uploads, refreshes, repairs and exports."""
