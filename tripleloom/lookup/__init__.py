"""Query the classification service and parse its logged responses."""
