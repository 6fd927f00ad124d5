"""Read release directories and stored tables, and publish tables safely."""
