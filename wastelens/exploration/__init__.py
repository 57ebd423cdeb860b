"""Exploratory analysis of raw items: table shapes, column types, strict cleaning and category counts."""
