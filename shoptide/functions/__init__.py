"""Column expressions shared by the jobs (time formats, image values, text)."""
