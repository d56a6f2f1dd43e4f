"""Jobs: each function builds one layer, report or audit as a DataFrame plan."""
