"""Jobs that load published open-data files into the tables of a store."""
