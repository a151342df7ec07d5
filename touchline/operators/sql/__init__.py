"""DuckDB SQL stating what the staging tables and marts return, for tests."""
