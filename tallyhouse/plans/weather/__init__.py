"""Jobs that load, merge, aggregate and impute daily weather readings."""
