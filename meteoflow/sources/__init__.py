"""Sources and sinks: raw snapshot files, staged Parquet, warehouse tables and JDBC."""
