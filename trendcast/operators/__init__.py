"""Relational building blocks over price series, forecasts and landed export lines."""
