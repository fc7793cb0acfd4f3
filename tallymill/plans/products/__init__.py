"""Product catalogue cleaning, incremental updates and reporting."""
