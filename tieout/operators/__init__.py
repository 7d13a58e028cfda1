"""Operators: functions of DataFrames that stage, value, match, control and report."""
