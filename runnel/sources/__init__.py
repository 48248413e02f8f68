"""Readers: files, in-program collections, message logs, database tables and replays."""
