"""Single analytics steps over DataFrames: checks, profiles, aggregates, transforms, models."""
