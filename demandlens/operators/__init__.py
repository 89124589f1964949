"""DataFrame -> DataFrame operators on order lines and monthly series."""
