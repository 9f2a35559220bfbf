"""Jobs over named tables: each takes a session and the folder holding the tables."""
