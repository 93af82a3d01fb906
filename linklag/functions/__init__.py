"""Column expressions shared by the jobs: dates, stamps and MySQL text."""
