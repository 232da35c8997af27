"""Writers: report text layouts, JSON and JDBC sinks, and the profile store upsert."""
