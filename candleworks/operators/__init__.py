"""Building-block DataFrame operators: candles, returns, rolling windows, checks."""
