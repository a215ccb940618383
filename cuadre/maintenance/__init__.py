"""Jobs that repair, update, key and cluster stored tables. Input data is never modified."""
