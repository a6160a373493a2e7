"""Column expressions shared by the operators (money, time, labels, ids)."""
