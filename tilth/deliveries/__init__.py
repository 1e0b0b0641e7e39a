"""CSV files exchanged with local offices and external model runs."""
