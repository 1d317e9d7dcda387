"""Jobs that read inputs, compose operators, and store or publish the results."""
