"""Data quality checks for staged inputs and the star schema built from them."""
