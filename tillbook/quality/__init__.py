"""Data quality checks that find errors in manually entered inputs and their impact on the marts."""
