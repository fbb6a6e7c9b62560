"""Column expressions shared by the jobs: IDs, text, JSON members and times."""
