"""Column expressions and the array routines that run on executors."""
