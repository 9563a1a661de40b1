"""Where rows come from: a remote SQL database, a folder of Parquet tables, or the catalog."""
