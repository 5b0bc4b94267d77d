"""DataFrame operators: shaping, relational work, quality rules, profiles, documents,
files and message logs."""
