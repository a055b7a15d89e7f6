"""Jobs that execute the plans, validate the results and publish tables."""
