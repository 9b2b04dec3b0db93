"""A bronze, silver and gold warehouse for budgets, accounting, time tracking and home sensors."""
