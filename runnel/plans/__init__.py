"""The named jobs of the project, each a function of (spark, folder)."""
