"""Writers: text files, message logs, database tables and key/value hashes."""
