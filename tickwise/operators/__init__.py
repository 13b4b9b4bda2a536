"""Relational operators: DataFrame -> DataFrame functions for batch and streams."""
