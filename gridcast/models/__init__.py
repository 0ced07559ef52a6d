"""Random-forest forecasting of hourly substation generation."""
