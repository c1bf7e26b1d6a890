"""DataFrame operators of the salary workflow."""
