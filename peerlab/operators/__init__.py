"""Operators: functions from school DataFrames to result DataFrames."""
