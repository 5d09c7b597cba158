"""DataFrame -> DataFrame operators: bars, indicators, EMA, universe, loads, screens, reports."""
