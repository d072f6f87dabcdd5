"""Writers: warehouse tables (append, replace, upsert, backup), lake folders, JDBC."""
