"""Analytics on feeds and stored history. Each analysis takes DataFrames and returns a DataFrame."""
