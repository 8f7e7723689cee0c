"""Analytics on the star schema and cleaned order lines: measures, rankings, trends and segments."""
