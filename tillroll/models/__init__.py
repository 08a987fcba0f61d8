"""Fitted models of shop traffic, ratings and daily sales."""
