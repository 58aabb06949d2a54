"""Table models, report plans, quality checks and learned models, composed from the operators."""
