"""End-to-end jobs over a source folder."""
