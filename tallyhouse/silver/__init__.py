"""Silver models: the typed current version of every record in the bronze logs."""
