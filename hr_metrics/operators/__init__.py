"""Reports and transformations: DataFrame in, DataFrame out, never collected."""
