"""Column expressions shared by the jobs: month windows, money, lenient parsing."""
