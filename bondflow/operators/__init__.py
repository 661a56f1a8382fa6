"""DataFrame-to-DataFrame operators. None collects to the driver or loops over rows."""
